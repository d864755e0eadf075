"""The DuckDB statements against independent Python versions of the same rules."""

import csv
import os
from decimal import Decimal, InvalidOperation

import duckdb
import pandas as pd
import pytest

from shopflow.plans import dashboard, source_files

TABLES = ["customer_feed", "booking_feed", "click_feed", "source_lines"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request):
    root = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    frames = {}
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
        frames[t] = pd.read_parquet(f"{root}/{t}.parquet")
    frames["_root"] = root
    return con, frames


def _fields(text):
    if text == "":
        return [""]
    return next(csv.reader([text]))


def test_field_split_matches_python_csv(data):
    con, frames = data
    got = {(r[0], r[1]): (list(r[2]), r[3]) for r in con.sql(source_files.PARSE_DELIMITED_LINES_SQL).fetchall()}
    for r in frames["source_lines"].itertuples():
        text = r.line[:-1] if r.line.endswith("\r") else r.line
        want = _fields(text)
        assert got[(r.file_name, r.line_no)] == (want, len(want)), (r.file_name, r.line_no)


def _distribution(values, k):
    counts = values.fillna("Unknown").value_counts()
    rows = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:k]
    total = sum(n for _, n in rows)
    return {label: (n, float((2000 * n + total) // (2 * total)) / 10) for label, n in rows}


def _keyed(df, key, text_key):
    df = df[df[key].notna()]
    if text_key:
        df = df[df[key] != ""]
    return df.sort_values("seq").groupby(key, sort=False).tail(1)


def test_payment_method_shares(data):
    con, frames = data
    got = {r[0]: (r[1], r[2]) for r in con.sql(dashboard.PAYMENT_METHOD_DISTRIBUTION_SQL).fetchall()}
    assert got == _distribution(_keyed(frames["booking_feed"], "booking_id", True)["payment_method"], 4)


def test_traffic_source_shares(data):
    con, frames = data
    got = {r[0]: (r[1], r[2]) for r in con.sql(dashboard.TRAFFIC_SOURCE_DISTRIBUTION_SQL).fetchall()}
    assert got == _distribution(_keyed(frames["click_feed"], "session_id", True)["traffic_source"], 4)


def _integral(text):
    try:
        d = Decimal(text)
    except (InvalidOperation, ValueError):
        return None
    return int(d) if d.is_finite() and d == d.to_integral_value() else None


def test_customer_load_follows_the_rules(data):
    con, frames = data
    lines = frames["source_lines"]
    lines = lines[lines.file_name.str.startswith("customer/")].sort_values(["file_name", "line_no"])
    headers = {r.file_name: r.line.rstrip("\r") for r in lines[lines.line_no == 1].itertuples()}
    table = {}
    for r in lines.itertuples():
        text = r.line[:-1] if r.line.endswith("\r") else r.line
        if r.line_no == 1 or text == "" or text == headers.get(r.file_name):
            continue
        f = _fields(text)
        if len(f) < 15 or f[0] == "":
            continue
        key = _integral(f[0])
        if key is None:
            continue
        table[key] = tuple(f[:15])
    got = {r[0]: (str(r[0]),) + tuple(r[1:]) for r in con.sql(source_files.LOAD_CUSTOMER_SQL).fetchall()}
    assert set(got) == set(table)
    for key, fields in table.items():
        assert got[key][1:] == fields[1:], key


def _attempt(payload):
    import json
    for n, text in ((1, payload), (2, payload.replace("\\", ""))):
        try:
            if isinstance(json.loads(text), dict):
                return n
        except ValueError:
            pass
    return 0


def test_landed_parse_attempts_match_strict_json(data):
    from shopflow.plans import landing
    con, frames = data
    root = frames["_root"]
    lines = pd.read_parquet(f"{root}/landing_lines.parquet")
    con.execute(f"CREATE OR REPLACE VIEW landing_lines AS SELECT * FROM read_parquet('{root}/landing_lines.parquet')")
    got = {(r[0], r[1]): r[3] for r in con.sql(landing.PARSE_ATTEMPTS_SQL).fetchall()}
    body = lines[lines.payload.notna() & (lines.payload != "processed")]
    assert len(got) == len(body)
    for r in body.itertuples():
        assert got[(r.file_name, r.line_no)] == _attempt(r.payload), (r.file_name, r.line_no)


def _utc(text):
    import datetime as dt
    import re
    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?", text):
        return None
    try:
        value = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def test_bookings_per_year(data):
    con, frames = data
    years = _keyed(frames["booking_feed"], "booking_id", True)["created_at"].map(_utc).dropna().map(lambda t: t.year)
    assert dict(con.sql(dashboard.TRANSACTIONS_PER_YEAR_SQL).fetchall()) == years.value_counts().to_dict()


def test_events_per_hour(data):
    con, frames = data
    clicks = frames["click_feed"].drop_duplicates("seq")
    hours = clicks["event_time"].map(_utc).dropna().map(lambda t: t.hour)
    assert dict(con.sql(dashboard.EVENTS_PER_HOUR_SQL).fetchall()) == hours.value_counts().to_dict()


def test_age_distribution(data):
    con, frames = data
    births = _keyed(frames["customer_feed"], "customer_id", False)["birthdate"]
    ages = births[births.map(_utc).notna()].map(lambda b: 2024 - int(b[:4]))
    counts = sorted(ages.value_counts().items(), key=lambda kv: (-kv[1], kv[0]))[:5]
    assert sorted(con.sql(dashboard.CUSTOMER_AGE_DISTRIBUTION_SQL).fetchall()) == sorted(counts)


def test_click_load_defaults_and_last_line_wins(data):
    con, frames = data
    lines = frames["source_lines"]
    lines = lines[lines.file_name.str.startswith("click_stream/")].sort_values(["file_name", "line_no"])
    headers = {r.file_name: r.line.rstrip("\r") for r in lines[lines.line_no == 1].itertuples()}
    defaults = ["UNKNOWN_SESSION", "UNKNOWN_EVENT", "1970-01-01T00:00:00Z", "UNKNOWN_EVENT_ID", "UNKNOWN_SOURCE", "event"]
    table = {}
    for r in lines.itertuples():
        text = r.line[:-1] if r.line.endswith("\r") else r.line
        if r.line_no == 1 or text == "" or text == headers.get(r.file_name):
            continue
        f = _fields(text)[:6]
        if f[0] == "":
            continue
        row = f + defaults[len(f):]
        if row[5] == "":
            row[5] = "event"
        table[f[0]] = tuple(row)
    got = {r[0]: tuple(r) for r in con.sql(source_files.LOAD_CLICK_STREAM_SQL).fetchall()}
    assert got == table


def test_keyed_stream_winners(data):
    import json
    from shopflow.plans import streams
    con, frames = data
    root = frames["_root"]
    msgs = pd.read_parquet(f"{root}/topic_messages.parquet")
    con.execute(f"CREATE OR REPLACE VIEW topic_messages AS SELECT * FROM read_parquet('{root}/topic_messages.parquet')")
    keys = {"customer": "customer_id", "product": "id", "transactions": "booking_id", "click_stream": "session_id"}
    best = {}
    for r in msgs.sort_values(["timestamp", "partition", "offset"]).itertuples():
        if r.topic not in keys:
            continue
        try:
            rec = json.loads(bytes(r.value).decode())
        except ValueError:
            continue
        if not isinstance(rec, dict):
            continue
        k = rec.get(keys[r.topic])
        if r.topic in ("customer", "product"):
            if isinstance(k, bool) or not isinstance(k, (int, float)) or k != int(k):
                continue
            k = str(int(k))
        elif not isinstance(k, str) or k in ("", "nan"):
            continue
        best[(r.topic, k)] = (r.partition, r.offset)
    got = {(r[0], r[1]): (r[2], r[3]) for r in con.sql(streams.STREAM_TO_KEYED_TABLES_SQL).fetchall()}
    assert got == best


def test_size_profile(data):
    con, frames = data
    lines = frames["source_lines"].copy()
    lines["entity"] = lines.file_name.str.split("/").str[0]
    lines["b"] = lines.line.map(lambda x: len(x.encode()) + 1)
    want = {}
    for e, g in lines.groupby("entity"):
        d = g[g.line_no != 1]
        want[e] = (g.file_name.nunique(), len(d), int(g.b.sum()), int(d.b.max()) if len(d) else None)
    got = {r[0]: tuple(r[1:]) for r in con.sql(source_files.TABLE_SIZE_PROFILE_SQL).fetchall()}
    assert got == want


def _object(text):
    import json
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _num(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def _text(v):
    import json
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return repr(v) if isinstance(v, float) else str(v)
    return json.dumps(v, separators=(",", ":"))


def test_customer_merge_types(data):
    from shopflow.entities import CUSTOMER
    from shopflow.plans import landing
    con, frames = data
    root = frames["_root"]
    lines = pd.read_parquet(f"{root}/landing_lines.parquet")
    con.execute(f"CREATE OR REPLACE VIEW landing_lines AS SELECT * FROM read_parquet('{root}/landing_lines.parquet')")
    want = {}
    for r in lines[(lines.topic == "customer") & lines.payload.notna() & (lines.payload != "processed")].itertuples():
        rec = _object(r.payload) or _object(r.payload.replace("\\", ""))
        if rec is None:
            continue
        row = []
        for f in CUSTOMER.fields:
            v = rec.get(f.name)
            if f.name == "customer_id":
                n = _num(v)
                row.append(int(n) if n is not None and n == int(n) else None)
            elif f.wire_type == "double":
                row.append(_num(v))
            else:
                row.append(_text(v))
        want[(r.file_name, r.line_no)] = tuple(row)
    got = {(r[0], r[1]): tuple(r[2:]) for r in con.sql(landing.MERGE_CUSTOMER_SQL).fetchall()}
    assert got.keys() == want.keys()
    for k, row in want.items():
        assert got[k] == row, k


def test_load_row_counts(data):
    con, frames = data
    lines = frames["source_lines"].sort_values(["file_name", "line_no"])
    headers = {r.file_name: r.line.rstrip("\r") for r in lines[lines.line_no == 1].itertuples()}
    rules = {"customer": (15, 0, True), "product": (10, 0, True), "transactions": (14, 2, False),
             "click_stream": (0, 0, False)}
    want = {}
    for r in lines.itertuples():
        text = r.line[:-1] if r.line.endswith("\r") else r.line
        if r.line_no == 1 or text == "" or text == headers.get(r.file_name):
            continue
        entity = r.file_name.split("/")[0]
        width, kpos, numeric = rules[entity]
        f = _fields(text)
        ok = len(f) >= width and len(f) > kpos and f[kpos] != "" and (not numeric or _integral(f[kpos]) is not None)
        acc, rej = want.get(entity, (0, 0))
        want[entity] = (acc + ok, rej + (not ok))
    got = {r[0]: (r[1], r[2]) for r in con.sql(source_files.LOAD_ROW_COUNTS_SQL).fetchall()}
    assert got == want


def test_chunk_statement_obeys_the_rules(data):
    from shopflow.plans import sizing
    con, frames = data
    lines = frames["source_lines"].copy()
    lines["entity"] = lines.file_name.str.split("/").str[0]
    lines["b"] = lines.line.map(lambda x: len(x.encode()) + 1)
    head = {e: int(g.sort_values("file_name").b.iloc[0]) for e, g in lines[lines.line_no == 1].groupby("entity")}
    chunks = pd.DataFrame(con.sql(sizing.SPLIT_INTO_CHUNKS_SQL).fetchall(),
                          columns=["entity", "chunk", "file_name", "line_no"])
    merged = chunks.merge(lines, on=["entity", "file_name", "line_no"])
    assert len(merged) == len(lines[lines.line_no != 1])
    for e, g in merged.sort_values(["file_name", "line_no"]).groupby("entity"):
        assert list(g.chunk) == sorted(g.chunk) and g.chunk.min() == 0
        assert sorted(g.chunk.unique()) == list(range(g.chunk.max() + 1))
        for _, c in g.groupby("chunk"):
            assert len(c) == 1 or head[e] + c.b.sum() <= sizing.CHUNK_BYTES


def test_scale_plan(data):
    con, frames = data
    lines = frames["source_lines"].copy()
    lines["entity"] = lines.file_name.str.split("/").str[0]
    lines["b"] = lines.line.map(lambda x: len(x.encode()) + 1)
    total = int(lines.b.sum())
    factor = 3221225472 / total
    want = {e: (int((g.line_no != 1).sum()), int(g.b.sum()), factor, int((g.line_no != 1).sum() * factor))
            for e, g in lines.groupby("entity")}
    got = {r[0]: tuple(r[1:]) for r in con.sql(source_files.SCALE_PLAN_SQL).fetchall()}
    assert got == want


def test_transaction_decoding(data):
    from shopflow.entities import TRANSACTIONS
    from shopflow.plans import messages
    con, frames = data
    root = frames["_root"]
    msgs = pd.read_parquet(f"{root}/topic_messages.parquet")
    con.execute(f"CREATE OR REPLACE VIEW topic_messages AS SELECT * FROM read_parquet('{root}/topic_messages.parquet')")
    want = {}
    for r in msgs[msgs.topic == "transactions"].itertuples():
        rec = _object(bytes(r.value).decode())
        if rec is None:
            continue
        cid = rec.get("customer_id")
        if cid is not None and (_num(cid) is None or _num(cid) != int(_num(cid))):
            continue
        row = []
        for f in TRANSACTIONS.fields:
            v = rec.get(f.name)
            if f.name == "customer_id":
                row.append(None if v is None else int(v))
            elif f.wire_type == "double":
                row.append(_num(v))
            else:
                row.append(_text(v))
        want[(r.partition, r.offset)] = tuple(row)
    got = {(r[0], r[1]): tuple(r[2:]) for r in con.sql(messages.DECODE_TRANSACTIONS_SQL).fetchall()}
    assert got == want


def test_header_mapped_product_scan(data):
    from shopflow.entities import PRODUCT
    con, frames = data
    lines = frames["source_lines"]
    lines = lines[lines.file_name.str.startswith("product/")]
    heads = {r.file_name: _fields(r.line.rstrip("\r")) for r in lines[lines.line_no == 1].itertuples()}
    want = []
    for r in lines.itertuples():
        text = r.line[:-1] if r.line.endswith("\r") else r.line
        if r.line_no == 1 or text == "":
            continue
        f = _fields(text)
        names = heads[r.file_name]
        row = []
        for n in PRODUCT.names:
            v = f[names.index(n)] if n in names and names.index(n) < len(f) else None
            row.append(v if v != "" else None)
        want.append(tuple(row))
    got = con.sql(source_files.CSV_SCAN_HEADER_SQL).fetchall()
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_wire_schema_inference(data):
    import re
    con, frames = data
    lines = frames["source_lines"].sort_values(["file_name", "line_no"])
    lines = lines.assign(entity=lines.file_name.str.split("/").str[0])
    want = []
    for e, g in lines.groupby("entity"):
        own = {r.file_name: r.line.rstrip("\r") for r in g[g.line_no == 1].itertuples()}
        names = _fields(own[sorted(own)[0]])
        flags = [True] * len(names)
        for r in g.itertuples():
            text = r.line[:-1] if r.line.endswith("\r") else r.line
            if r.line_no == 1 or text == "" or text == own.get(r.file_name):
                continue
            f = _fields(text)
            if len(f) != len(_fields(own[r.file_name])):
                continue
            for i, v in enumerate(f[:len(names)]):
                typed = v in ("", "nan", "true", "false") or re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", v)
                flags[i] = flags[i] and bool(typed)
        want += [(f"{e}_schema", i, n, "double" if flags[i] else "string") for i, n in enumerate(names)]
    got = con.sql(source_files.INFER_WIRE_SCHEMA_SQL).fetchall()
    assert sorted(got) == sorted(want)


def test_grow_statement_counts(data):
    from shopflow.plans import sizing
    con, frames = data
    lines = frames["source_lines"].copy()
    lines["entity"] = lines.file_name.str.split("/").str[0]
    lines["b"] = lines.line.map(lambda x: len(x.encode()) + 1)
    factor = 3221225472 / int(lines.b.sum())
    want = {}
    for e, g in lines.groupby("entity"):
        d = g[g.line_no != 1].sort_values(["file_name", "line_no"])
        n = len(d)
        whole, rem = divmod(int(n * factor), n)
        for c in range(whole):
            want[(e, c)] = (n, int(d.line_no.sum()))
        if rem:
            want[(e, whole)] = (rem, int(d.line_no.iloc[:rem].sum()))
    got = {(r[0], r[1]): (r[2], r[3]) for r in con.sql(
        f"SELECT entity, copy, count(*), sum(line_no) FROM ({sizing.GROW_TO_TARGET_SIZE_SQL}) GROUP BY 1, 2").fetchall()}
    assert got == want


def test_oversample_statement_counts(data):
    from shopflow.plans import sizing
    con, frames = data
    lines = frames["source_lines"]
    lines = lines[lines.file_name.str.startswith("product/")].sort_values(["file_name", "line_no"])
    b = lines.line.map(lambda x: len(x.encode()) + 1)
    h = int(b[lines.line_no == 1].iloc[0])
    d_rows = lines[lines.line_no != 1]
    d_bytes = b[lines.line_no != 1]
    total, target = int(d_bytes.sum()), 524288000
    if h + total >= target:
        want = {0: len(d_rows)}
    else:
        copies = (target - h) // total
        room = target - h - copies * total
        want = {c: len(d_rows) for c in range(copies)}
        lead = int((d_bytes.cumsum() <= room).sum())
        if lead:
            want[copies] = lead
    got = dict(con.sql(f"SELECT copy, count(*) FROM ({sizing.OVERSAMPLE_TO_BYTES_SQL}) GROUP BY 1").fetchall())
    assert got == want


def test_scale_statement(data):
    from shopflow.plans import sizing
    con, frames = data
    feed = frames["product_feed"] if "product_feed" in frames else pd.read_parquet(
        os.path.join(frames["_root"], "product_feed.parquet"))
    con.execute(f"CREATE OR REPLACE VIEW product_feed AS SELECT * FROM read_parquet('{frames['_root']}/product_feed.parquet')")
    seqs = sorted(feed.seq)
    n = len(seqs)
    whole, rem = divmod(int(n * 2.5), n)
    want = {c: (n, sum(seqs)) for c in range(whole)}
    if rem:
        want[whole] = (rem, sum(seqs[:rem]))
    got = {r[0]: (r[1], r[2]) for r in con.sql(
        f"SELECT copy, count(*), sum(seq) FROM ({sizing.SCALE_PRODUCT_FEED_SQL}) GROUP BY 1").fetchall()}
    assert got == want


def _frame(frames, name):
    return pd.read_parquet(os.path.join(frames["_root"], f"{name}.parquet"))


def _view(con, frames, name):
    con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{frames['_root']}/{name}.parquet')")


def test_null_profile_and_overview(data):
    from shopflow.plans import feeds
    con, frames = data
    bookings = frames["booking_feed"]
    assert dict(con.sql(feeds.BOOKING_NULL_PROFILE_SQL).fetchall()) == bookings.isna().sum().astype(int).to_dict()
    _view(con, frames, "product_feed")
    products = _frame(frames, "product_feed")
    want = (products.id.dropna().nunique(), frames["customer_feed"].customer_id.dropna().nunique(),
            bookings.booking_id[bookings.booking_id.notna() & (bookings.booking_id != "")].nunique())
    assert con.sql(dashboard.DASHBOARD_OVERVIEW_SQL).fetchall()[0] == want


def test_cells_unknown_fill_and_colours(data):
    from shopflow.entities import PRODUCT
    from shopflow.plans import keyed_jobs
    con, frames = data
    _view(con, frames, "product_feed")
    table = _keyed(_frame(frames, "product_feed"), "id", False)
    cells = set()
    for r in table.itertuples():
        for f in PRODUCT.value_fields:
            v = getattr(r, f.name)
            if v is not None and not (isinstance(v, float) and pd.isna(v)):
                cells.add((str(int(r.id)), f.family, f.name, str(int(v)) if f.name == "year" else v))
    assert set(con.sql(keyed_jobs.PRODUCT_CELLS_SQL).fetchall()) == cells
    filled = {r[0]: r[1:] for r in con.sql(keyed_jobs.PRODUCTS_UNKNOWN_FILLED_SQL).fetchall()}
    for r in table.itertuples():
        row = filled[int(r.id)]
        assert row[0] == (r.gender if r.gender is not None else "Unknown")
        assert (row[6] is None) == pd.isna(r.year)
    colours = table.baseColour.dropna().value_counts().to_dict()
    assert dict(con.sql(dashboard.BASE_COLOUR_COUNTS_SQL).fetchall()) == colours


def _data_lines(frames, prefix):
    lines = frames["source_lines"]
    lines = lines[lines.file_name.str.startswith(prefix)].sort_values(["file_name", "line_no"])
    heads = {r.file_name: r.line.rstrip("\r") for r in lines[lines.line_no == 1].itertuples()}
    for r in lines.itertuples():
        text = r.line[:-1] if r.line.endswith("\r") else r.line
        if r.line_no == 1 or text == "" or text == heads.get(r.file_name):
            continue
        yield r.file_name, r.line_no, text, _fields(text)


def test_transaction_scans_and_load(data):
    con, frames = data
    rows = list(_data_lines(frames, "transactions/"))
    bad = {(f, n): t for f, n, t, x in rows if len(x) > 14}
    got_bad = {(r[0], r[1]): r[2] for r in con.sql(source_files.CSV_MALFORMED_REPORT_SQL).fetchall()}
    assert got_bad == bad
    ok = {(f, n): tuple((x + [None] * 14)[i] or None for i in range(14)) for f, n, t, x in rows if len(x) <= 14}
    got_ok = {(r[0], r[1]): tuple(r[2:]) for r in con.sql(source_files.CSV_SCAN_SKIP_MALFORMED_SQL).fetchall()}
    assert got_ok == ok
    table = {}
    for f, n, t, x in rows:
        if len(x) >= 14 and x[2] != "":
            table[x[2]] = tuple(x[:14])
    assert {r[2]: tuple(r) for r in con.sql(source_files.LOAD_TRANSACTIONS_SQL).fetchall()} == table


def test_click_load_by_event(data):
    con, frames = data
    defaults = ["", "UNKNOWN_EVENT", "1970-01-01T00:00:00Z", "UNKNOWN_EVENT_ID", "UNKNOWN_SOURCE", "event"]
    table = {}
    for f, n, t, x in _data_lines(frames, "click_stream/"):
        if x[0] == "" or (len(x) > 3 and x[3] == ""):
            continue
        row = x[:6] + defaults[len(x[:6]):]
        if row[5] == "":
            row[5] = "event"
        table[row[3]] = tuple(row)
    assert {r[3]: tuple(r) for r in con.sql(source_files.LOAD_CLICK_STREAM_BY_EVENT_SQL).fetchall()} == table


def test_transaction_repair(data):
    from shopflow.entities import TRANSACTIONS
    from shopflow.plans import landing
    con, frames = data
    _view(con, frames, "landing_lines")
    merged = {(r[0], r[1]): r[2:] for r in con.sql(landing.MERGE_TRANSACTIONS_SQL).fetchall()}
    want = {}
    for k, row in merged.items():
        row = list(row)
        row[TRANSACTIONS.names.index("product_metadata")] = "metadata"
        if all(v is not None for n, v in zip(TRANSACTIONS.names, row) if n != "promo_code"):
            want[k] = tuple(row)
    assert {(r[0], r[1]): tuple(r[2:]) for r in con.sql(landing.REPAIR_TRANSACTIONS_SQL).fetchall()} == want


def test_customer_conform_and_stream_counts(data):
    from shopflow.plans import messages, streams
    con, frames = data
    _view(con, frames, "topic_messages")
    msgs = _frame(frames, "topic_messages")
    conform, counts, sessions = {}, {}, {}
    for r in msgs.sort_values(["timestamp", "partition", "offset"]).itertuples():
        rec = _object(bytes(r.value).decode())
        if rec is None:
            continue
        if r.topic == "customer":
            conform[(r.partition, r.offset)] = _num(rec.get("customer_id")) is not None
        if r.topic == "click_stream":
            name = rec.get("event_name")
            label = name if isinstance(name, str) else "Unknown"
            counts[label] = counts.get(label, 0) + 1
            sid = rec.get("session_id")
            if isinstance(sid, str) and sid != "":
                sessions[sid] = tuple(_text(rec.get(n)) for n in
                                      ["session_id", "event_name", "event_time", "event_id", "traffic_source",
                                       "event_metadata"])
    assert {(r[0], r[1]): r[2] for r in con.sql(messages.CONFORM_CUSTOMER_MESSAGES_SQL).fetchall()} == conform
    assert dict(con.sql(streams.STREAM_EVENT_NAME_COUNTS_SQL).fetchall()) == counts
    assert {r[0]: tuple(r) for r in con.sql(streams.STREAM_CLICK_SESSIONS_KEYED_SQL).fetchall()} == sessions


def test_event_keyed_distribution(data):
    con, frames = data
    got = {r[0]: (r[1], r[2]) for r in con.sql(dashboard.EVENT_NAME_DISTRIBUTION_ALL_EVENTS_SQL).fetchall()}
    assert got == _distribution(_keyed(frames["click_feed"], "event_id", True)["event_name"], 5)


def _nan_safe(rows):
    return sorted((tuple("nan" if isinstance(v, float) and v != v else v for v in r) for r in rows), key=repr)


def test_inferred_customer_scan_and_product_load(data):
    con, frames = data
    heads = {}
    for r in frames["source_lines"][frames["source_lines"].line_no == 1].itertuples():
        heads[r.file_name] = len(_fields(r.line.rstrip("\r")))
    doubles = {0, 10, 11}
    want = []
    for f, n, t, x in _data_lines(frames, "customer/"):
        if len(x) != heads[f]:
            continue
        want.append(tuple((float(v) if v != "" else None) if i in doubles else (v or None) for i, v in enumerate(x)))
    got = con.sql(source_files.CSV_SCAN_INFERRED_SQL).fetchall()
    assert _nan_safe(got) == _nan_safe(want)
    table = {}
    for f, n, t, x in _data_lines(frames, "product/"):
        if len(x) >= 10 and x[0] != "" and _integral(x[0]) is not None:
            table[_integral(x[0])] = tuple(x[1:10])
    assert {r[0]: tuple(r[1:]) for r in con.sql(source_files.LOAD_PRODUCT_SQL).fetchall()} == table


@pytest.mark.parametrize("topic", ["product", "click_stream"])
def test_other_merges(data, topic):
    from shopflow.entities import ENTITIES
    from shopflow.plans import landing
    con, frames = data
    _view(con, frames, "landing_lines")
    lines = _frame(frames, "landing_lines")
    entity = ENTITIES[topic]
    want = {}
    for r in lines[(lines.topic == topic) & lines.payload.notna() & (lines.payload != "processed")].itertuples():
        rec = _object(r.payload) or _object(r.payload.replace("\\", ""))
        if rec is None:
            continue
        row = []
        for f in entity.fields:
            v = rec.get(f.name)
            if f.name == "id":
                num = _num(v)
                row.append(int(num) if num is not None and num == int(num) else None)
            elif f.wire_type == "double":
                row.append(_num(v))
            else:
                row.append(_text(v))
        want[(r.file_name, r.line_no)] = tuple(row)
    sql = landing.MERGE_PRODUCT_SQL if topic == "product" else landing.MERGE_CLICK_STREAM_SQL
    assert {(r[0], r[1]): tuple(r[2:]) for r in con.sql(sql).fetchall()} == want

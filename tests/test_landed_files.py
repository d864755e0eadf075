"""Part files without a header, and tables written and read through their own schema document. All rows are made up."""

import json

from pyspark.sql import functions as F

from shopflow.entities import CUSTOMER, ENTITIES, from_record_schema
from shopflow.operators.messages import decode_record, encode_rows
from shopflow.plans.landing import read_parts_positional
from shopflow.plans.source_files import infer_schemas_of, load_lines, record_schema_documents


def test_part_files_keep_file_and_line_order(spark, tmp_path):
    big = [f'"{{""id"":{i},""t"":""a, b""}}",{i}' for i in range(40_000)]
    (tmp_path / "part-0.csv").write_text("\n".join(big) + "\n")
    (tmp_path / "part-1.csv").write_text('processed\n\\N,x,too many\n"",\na\\\\b\\nc\n')
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(128 * 1024))
    try:
        rows = read_parts_positional(spark, str(tmp_path), width=2).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    files = {name: sorted(tuple(r)[1:] for r in rows if r.file_name.endswith(name)) for name in ("part-0.csv", "part-1.csv")}
    assert files["part-0.csv"] == [(i + 1, f'{{"id":{i},"t":"a, b"}}', str(i)) for i in range(40_000)]
    assert files["part-1.csv"] == [(1, "processed", None), (2, None, "x"), (3, "", ""), (4, "a\\b\nc", None)]


def test_known_entities_survive_their_schema_document():
    for entity in ENTITIES.values():
        assert from_record_schema(entity.avro_schema_json()) == entity


def test_a_table_is_loaded_and_sent_through_its_inferred_document(spark, tmp_path):
    rows = ["sku,price,in_stock,note", "a1,2.50,true,first", "a2,,false,\"x, y\"", "a1,3,nan,last"]
    lines = spark.createDataFrame([("stock/a.csv", i, t) for i, t in enumerate(rows, 1)], "file_name string, line_no long, line string")
    (document,) = record_schema_documents(infer_schemas_of(lines)).values()
    entity = from_record_schema(document)
    assert (entity.name, entity.key, [f.wire_type for f in entity.fields]) == ("stock", "sku", ["string", "double", "double", "string"])
    table = load_lines(lines, entity, str(tmp_path / "stock"))
    assert sorted(map(tuple, table.collect())) == [("a1", "3", "nan", "last"), ("a2", "", "false", "x, y")]
    typed = table.select("sku", F.expr("try_cast(price AS double)").alias("price"), F.lit(1.0).alias("in_stock"), "note")
    sent = encode_rows(typed, entity)
    back = sent.select(decode_record(F.col("value").cast("string"), entity).alias("r")).select("r.*")
    assert back.schema == entity.wire_schema() and sorted(map(tuple, back.collect())) == sorted(map(tuple, typed.collect()))


def test_customer_document_keeps_families(spark):
    entity = from_record_schema(json.dumps({"name": "customer_schema", "fields": [{"name": "customer_id", "type": "double"}, {"name": "email", "type": "string"},
                                                                                {"name": "extra", "type": "string"}]}))
    assert entity.families() == {CUSTOMER.family_of("email"): ["email"], "default": ["extra"]} and entity.numeric_key

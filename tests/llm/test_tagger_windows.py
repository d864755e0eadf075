"""Windows of the character tagger: a span is found wherever it stands."""

import numpy as np

from shopflow.llm import personal_data, tagger


def test_spans_are_found_at_every_position(monkeypatch):
    """The decoder here tags each run of q and @, as far as its window shows it."""

    def decode(weights, chars):
        inside = (chars == ord("q")) | (chars == ord("@"))
        begins = inside & ~np.pad(inside, ((0, 0), (1, 0)))[:, :-1]
        return np.where(begins, 1, np.where(inside, 2, 0)), np.ones(chars.shape)

    monkeypatch.setattr(tagger, "decode", decode)
    for name in (3, 11, 40, 60):
        span = "q" * name + "@" + "q" * 9
        texts = ["x" * i + span + tail for i in range(130) for tail in ("", " and more text " * 12)]
        assert personal_data.tagged_spans({}, texts) == [[(t.index("q"), 0, t.index("q") + len(span))] for t in texts]


def test_tagged_spans_keep_off_ranges_that_are_taken():
    r = np.random.default_rng(3)
    for _ in range(200):
        spans = [(int(a), 0, int(a + n)) for a, n in zip(r.integers(0, 60, 8), r.integers(1, 9, 8))]
        taken = [(int(a), int(a + n)) for a, n in zip(r.integers(0, 60, 5), r.integers(1, 20, 5))]
        assert personal_data.free_spans(spans, taken) == [(a, k, b) for a, k, b in spans if not any(a < d and c < b for c, d in taken)]

"""Near copies at the threshold whose sketches look less alike than the texts are."""

import numpy as np
import pyarrow as pa

from shopflow.llm import near_copies


def test_unlucky_sketches_lose_no_link(spark):
    # With this seed, 80 % of the shingles are shared but less than 65 % of the smallest ones.
    words = [f"w{x}" for x in np.random.default_rng(113).integers(0, 10**9, 1110)]
    pair = [" ".join(words[:1000]), " ".join(words[:890] + words[1000:])]
    one, two = near_copies.shingle_sets(pa.array(pair), 5)
    assert near_copies.estimate(one[:64], two[None, :64])[0] < 0.65
    assert len(np.intersect1d(one, two)) / len(np.union1d(one, two)) >= 0.8
    got = near_copies.near_duplicates(spark.createDataFrame(list(enumerate(pair)), "doc_id long, text string")).collect()
    assert {x.component_id for x in got} == {0}

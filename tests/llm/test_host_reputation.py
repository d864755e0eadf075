"""Host reputation: how much a host's domain weighs, and what its domain is."""

from pyspark.sql import functions as F

from shopflow.llm import url_rules


def test_a_domain_weighs_little_where_its_hosts_differ(spark):
    def bad_host(others: list[int]):
        """``others``: blocked pages of ten per other host of the domain."""
        pages = [("bad.example.com", True)] * 10 + [(f"h{i}.example.com", j < n) for i, n in enumerate(others) for j in range(10)]
        table = url_rules.reputation(spark.createDataFrame(pages, "host string, bad boolean"))
        return table.where("host = 'bad.example.com'").first()

    assert bad_host([0] * 18 + [10]).low > url_rules.BLOCK_ABOVE
    assert bad_host([5, 4, 6, 5] * 5).bad_share < 0.9


def test_registered_domains_under_long_suffixes(spark):
    hosts = ["a.shop.co.uk", "shop.com.au", "a.b.example.com", "co.uk", "localhost", ""]
    df = spark.createDataFrame([(h,) for h in hosts], "host string").withColumns(url_rules.host_levels(F.col("host")))
    assert [(r.suffix, r.domain) for r in df.collect()] == [("co.uk", "shop.co.uk"), ("com.au", "shop.com.au"), ("com", "example.com"),
                                                            ("co.uk", "co.uk"), ("localhost", "localhost"), ("", "")]

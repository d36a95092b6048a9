"""Where the terms of the address filter are looked for. All addresses are made up."""

from barlake.llm import url_filter


def test_terms_count_in_the_whole_address(spark):
    urls = {
        "http://a.net/search?tag=porn": "block", "http://a.net/x#casino": "block", "www.casino-win.net/x": "block",
        "http://a.net/free?sort=cheap": "block", "http://a.net/en/12?page=2&ref=x": "allow", "www.essex.net/x": "allow",
    }
    rows = url_filter.filter_urls(spark.createDataFrame([(u,) for u in urls], "url string")).collect()
    assert {r["url"]: r["verdict"] for r in rows} == urls


def test_words_with_harmless_uses_do_not_block_alone(spark):
    paths = ["sex-education", "ford-escort-parts", "book/time-slots", "help/spam-folder", "adult-education", "what-is-phishing"]
    urls = {f"http://a.net/{p}": "allow" for p in paths} | {"http://a.net/escort-sex": "block", "http://a.net/porno": "block"}
    rows = url_filter.filter_urls(spark.createDataFrame([(u,) for u in urls], "url string")).collect()
    assert {r["url"]: r["verdict"] for r in rows} == urls


def test_vocabulary_from_a_table(spark):
    rows = [("Roulette ", 2.0), ("roulette", 0.5), ("chips", 0.5), ("dice", 0.5), ("", 1.0), (None, 1.0), ("none", None), ("zero", 0.0)]
    strict, soft = url_filter.read_terms(spark.createDataFrame(rows, "term string, weight double"))
    assert (strict, soft) == (("roulette",), ("chips", "dice"))
    pages = spark.createDataFrame([("http://a.net/chips",), ("http://a.net/chips/dice",), ("http://a.net/roulette",)], "url string")
    assert [r["verdict"] for r in url_filter.filter_urls(pages, strict=strict, soft=soft).collect()] == ["allow", "block", "block"]

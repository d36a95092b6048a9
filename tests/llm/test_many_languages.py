"""Documents in more than three languages, from made-up words."""

from barlake.llm import languages


def test_all_five_languages_of_a_text_are_found(spark):
    words = {"a": "baba abab", "b": "dede eded", "c": "fifi ifif", "d": "gogo ogog", "e": "kuku ukuk"}
    model = languages.learn_languages(spark.createDataFrame([((w + " ") * 50, k) for k, w in words.items()], "text string, lang string"))
    docs = spark.createDataFrame([(" ".join(words.values()) + " ",), (words["c"] + " ",)], "text string").selectExpr("repeat(text, 30) text")
    found = [{x["lang"] for x in r["languages"]} for r in languages.identify_languages(docs, model).collect()]
    assert found == [set(words), {"c"}]

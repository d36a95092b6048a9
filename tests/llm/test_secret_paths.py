"""Paths and file names are no secrets. All keys and paths are made up."""

import numpy as np
from pyspark.sql import functions as F

from barlake.llm import secrets


def test_dated_paths_and_file_names_stay(spark):
    clean = [
        "2023/05/my-article-title-here", "product_listing_page_2_final_version", "/news/2024/11/03/Storm-hits-the-north-coast",
        "IMG_20230512_summer_holiday_beach", "quarterly-report_v2_final_2021",
    ]
    keys = ["q7Rt2LmX9vKc4ZpW8sYd1NhB6", "q7Rt2LmX-9vKc4ZpW_8sYd1NhB6", "A7K2M-9QX4T-B3ZL8-W5RN6-P1VD0"]
    docs = spark.createDataFrame([(f"see {x} there",) for x in clean + keys], "text string")
    found = {r["text"][4:-6] for r in secrets.find_secrets(docs).filter(F.size("secrets") > 0).collect()}
    assert found == set(keys)


def test_redaction_of_many_and_overlapping_secrets(spark):
    rng = np.random.default_rng(3)
    texts = ["é" * 40 + "".join(rng.choice(list("abc日 "), 9000)), "abc", "x" * 50, None]
    spans = [sorted((int(a), int(a + n), 0) for a, n in zip(rng.integers(0, 9000, 1500), rng.integers(1, 9, 1500), strict=True)), [], [(0, 50, 1)], []]
    docs = spark.createDataFrame(list(zip(texts, spans, strict=True)), "text string, secrets array<struct<start:int,end:int,kind:int>>")

    def expected(text, found):
        out, at = "", 0
        for start, end, _ in found:
            if start > at or not (out or at):
                out += text[at:start] + "[secret]"
            at = max(at, end)
        return out + text[at:] if text else text

    assert [r["text"] for r in secrets.redact(docs).collect()] == [expected(*x) for x in zip(texts, spans, strict=True)]

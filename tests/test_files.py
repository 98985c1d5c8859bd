"""Landed-file jobs against reference SQL, plus hand-made edge rows."""

import csv

import pytest


def test_raw_tokens_follow_java_split(spark):
    from pyspark.sql import functions as F
    from eventide.functions.text import raw_tokens, word_tokens
    df = spark.createDataFrame([("-Go, go!",), ("",), ("--",), ("a b",), (None,)], "value string")
    got = [r[0] for r in df.select(raw_tokens(F.col("value"))).collect()]
    assert got == [["", "Go", "go"], [""], [], ["a", "b"], None]
    low = [r[0] for r in df.select(word_tokens(F.col("value"))).collect()]
    assert low[0] == ["go", "go"] and low[2] == []

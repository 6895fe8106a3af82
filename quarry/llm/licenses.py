"""Licence scan by diagonal voting, in DataFrame functions only.

Every run of words in a text is joined to the word runs of the licence templates. A match at
text position p and template position t votes for the diagonal p - t, the place where the
template would start. Neighbouring diagonals are one place with words added or left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Phrases that must occur word for word, and their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Typical wording of notices, of which most must occur together, and their labels.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "under the terms of the gnu lesser general public license": "lgpl",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under a creative commons attribution license": "cc-by",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
}
LEAST_COVERED = 0.65  # share of a notice's word triples; one strange word breaks two or three
MAX_SHIFT = 3  # words added or left out between two parts of one place


def _template_grams(spark: SparkSession) -> DataFrame:
    """Word pairs of the phrases and word triples of longer templates, with their positions."""
    rows = []
    for text, label in [*PHRASES.items(), *NOTICES.items()]:
        words = text.split()
        width = min(3, len(words))
        total = len(words) - width + 1
        for at in range(total):
            first, second, third = [*words[at:at + width], None][:3]
            rows.append((text, label, text in PHRASES, total, at, first, second, third))
    grams = spark.createDataFrame(
        rows, "template string, label string, exact boolean, n_grams int, t_at int, t1 string, t2 string, t3 string")
    return grams.withColumn("t_hash", F.xxhash64("t1", "t2"))


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Places of licence wording in every text.

    Returns one row per input row: ``id``, ``n_words`` and ``places``, an array of ``template``, ``label``,
    ``exact`` (a phrase), ``start`` (word position), ``covered`` (share of the template found)
    sorted by start. Phrases must occur word for word; notices need ``LEAST_COVERED``. A null
    or empty text has no places; rows with equal ids are kept apart; other columns are ignored.
    """
    words = F.regexp_extract_all(F.translate(F.col(text_col), UPPER, LOWER), F.lit(WORD), F.lit(0))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), words.alias("words"))
    rows = rows.withColumn("n_words", F.coalesce(F.array_size("words"), F.lit(0)).cast("long"))
    rest = F.greatest(F.size("words"), F.lit(1))
    runs = F.arrays_zip(F.col("words").alias("w1"), F.slice("words", 2, rest).alias("w2"), F.slice("words", 3, rest).alias("w3"))
    grams = (rows.select("row", "id", "n_words", F.posexplode_outer(runs).alias("at", "gram"))
             .select("row", "id", "n_words", "at", "gram.*").withColumn("hash", F.xxhash64("w1", "w2")))
    # The templates are a fixed list of some hundred rows.
    templates = F.broadcast(_template_grams(docs.sparkSession))
    same = ((F.col("hash") == F.col("t_hash")) & (F.col("w1") == F.col("t1")) & (F.col("w2") == F.col("t2"))
            & (F.col("t3").isNull() | (F.col("w3") == F.col("t3"))))
    # The first word stays without a match too, so that every text keeps a row.
    votes = (grams.join(templates, same, "left").where(F.col("template").isNotNull() | (F.coalesce("at", F.lit(0)) == 0))
             .withColumn("diagonal", F.col("at") - F.col("t_at")))
    diagonals = (votes.groupBy("row", "id", "n_words", "template", "label", "exact", "n_grams", "diagonal")
                 .agg(F.collect_set("t_at").alias("found")))
    # A phrase's diagonals stay apart; those of a notice join when they are close.
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(along) > MAX_SHIFT)
    places = (diagonals.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int"))
              .withColumn("place", F.sum("new").over(along))
              .groupBy("row", "id", "n_words", "template", "label", "exact", "n_grams", "place")
              .agg(F.min("diagonal").alias("start"), F.flatten(F.collect_list("found")).alias("found"))
              .withColumn("covered", F.size(F.array_distinct("found")) / F.col("n_grams")))
    whole = F.when(F.col("exact"), F.col("covered") == 1).otherwise(F.col("covered") >= LEAST_COVERED)
    place = F.when(whole, F.struct(F.greatest("start", F.lit(0)).cast("long").alias("start"), "template", "label", "exact", "covered"))
    return places.groupBy("row", "id", "n_words").agg(F.sort_array(F.collect_list(place)).alias("places")).drop("row")

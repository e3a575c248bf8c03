"""License notices by diagonal voting.

Every pair of neighbouring words of every text is hashed and joined to the
places where the license templates hold the same pair.  Matches on one
diagonal (place in the text minus place in the template) belong to one copy of
the template.  Votes are added by diagonal, neighbouring diagonals are merged
(a word more or less shifts the rest by one), and a span counts once it covers
enough of its template.  All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.text import whole_text

#: Phrases that count wherever their words stand next to each other.
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))

#: Sentences by which common licenses are recognised, in lower case without punctuation.
NOTICES = (
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit"),
    ("licensed under the apache license version 2 0", "apache"),
    ("you may not use this file except in compliance with the license", "apache"),
    ("licensed under the gnu general public license version", "gpl"),
    ("this program is free software you can redistribute it and or modify it", "gpl"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("this source code form is subject to the terms of the mozilla public license", "mpl"),
    ("licensed under cc by nc 4 0", "cc-by-nc"),
    ("licensed under cc by 4 0", "cc-by"),
    ("licensed under cc by sa 4 0", "cc-by-sa"),
)

_SEPARATORS = r"[\x00-/:-`{-\x7F]+"
_END = "\0"  # never part of a word


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: tuple[tuple[str, str], ...] = PHRASES,
    notices: tuple[tuple[str, str], ...] = NOTICES,
    min_cover: float = 0.82,
    max_shift: int = 3,
) -> DataFrame:
    """Per row: ``n_words``, ``n_base`` (places of the phrases),
    ``first_word`` and ``last_word`` (their smallest and largest start, from
    0), ``base_labels``, ``labels`` (also those of notices of which at least
    ``min_cover`` was found) and ``score`` (the largest cover, 0 to 1).

    Templates have 2 to 64 words.  Null texts count as empty and give one row
    without labels, as do rows without a match; each of several rows with one
    identifier is scanned by itself; further columns are ignored.
    """
    grams = [
        (t, exact, label, len(w), k, w[k], w[k + 1])
        for t, (text, label, exact) in enumerate([(*p, True) for p in phrases] + [(*n, False) for n in notices])
        for w in [text.split()]
        for k in range(len(w) - 1)
    ]
    schema = "template int, exact boolean, label string, length int, place int, one string, two string"
    # One more row matches the end mark of each text, so that every text has a row.
    templates = docs.sparkSession.createDataFrame([*grams, (-1, False, None, 0, 0, _END, None)], schema)
    templates = templates.withColumn("gram", F.xxhash64("one", "two"))

    # lower() also changes letters beyond ASCII, which stay letters and so change no word's place.
    split = F.array_remove(F.split(F.lower(whole_text(text_col)), _SEPARATORS), "")
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.concat(split, F.array(F.lit(_END))).alias("words")
    )
    following = F.get("words", F.col("at") + 1)
    votes = (
        texts.select("row", "id", "words", F.posexplode("words").alias("at", "word"))
        .withColumn("gram", F.xxhash64("word", following))
        .join(F.broadcast(templates), "gram")
        .filter((F.col("word") == F.col("one")) & following.eqNullSafe(F.col("two")))
        .select("row", "id", "at", "template", "exact", "label", "length", "place")
        .repartition("row")
    )
    diagonals = votes.groupBy("row", "id", "template", "exact", "label", "length", (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.expr("bit_or(shiftleft(1L, place))").alias("cover")
    )
    order = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > max_shift, F.lit(True))
    whole = F.col("exact") & (F.bit_count("cover") == F.col("length") - 1)
    spans = (
        diagonals.withColumn("apart", apart.cast("int"))
        .withColumn("span", F.sum("apart").over(order))
        .groupBy("row", "id", "template", "exact", "label", "length", "span")
        .agg(
            F.bit_or("cover").alias("cover"),
            F.count(F.when(whole, 1)).alias("places"),
            F.min(F.when(whole, F.col("diagonal"))).alias("first"),
            F.max(F.when(whole, F.col("diagonal"))).alias("last"),
            F.max("diagonal").alias("end"),
        )
        .withColumn("share", F.bit_count("cover") / (F.col("length") - 1))
    )
    base = F.col("exact") & (F.col("places") > 0)
    found = base | (~F.col("exact") & (F.col("share") >= min_cover))
    real = F.col("template") >= 0
    joined = lambda c: F.array_join(F.array_sort(F.collect_set(F.when(real & c, F.col("label")))), ",")
    return spans.groupBy("row", "id").agg(
        F.max(F.when(~real, F.col("end"))).cast("long").alias("n_words"),
        F.coalesce(F.sum(F.when(real, F.col("places"))), F.lit(0)).cast("long").alias("n_base"),
        F.min("first").cast("long").alias("first_word"),
        F.max("last").cast("long").alias("last_word"),
        joined(base).alias("base_labels"),
        joined(found).alias("labels"),
        F.coalesce(F.max(F.when(real, F.when(F.col("exact") & ~base, 0.0).otherwise(F.col("share")))), F.lit(0.0)).alias("score"),
    ).withColumnRenamed("id", id_col).drop("row")

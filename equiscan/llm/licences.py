"""Find licence statements in documents by a positional index of rare words.

The licence texts below are indexed by word and position.  In each document only
the rarest word of a licence is looked up; its place fixes where the licence
would begin, the other words are compared at their relative positions, and a key
phrase must stand there word for word.  Everything runs as column expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Phrases that name a licence; every place is reported.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Statements: label, wording, and the phrase that must occur exactly.
STATEMENTS = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "hereby granted free of charge"),
    ("apache", "licensed under the apache license version 2 0", "apache license version 2"),
    ("lgpl", "gnu lesser general public license", "lesser general public license"),
    ("agpl", "gnu affero general public license", "affero general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    ("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "for any purpose with or without fee"),
    ("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    ("cc0", "dedicated to the public domain under cc0", "cc0"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
)

# Share of a statement's words that must stand at their relative positions.
LEAST_SHARE = 0.7

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Lower-case words: runs of digits, letters and characters beyond ASCII; none for null."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), _SEPARATORS), "")


def _rarity(words: DataFrame) -> dict[str, int]:
    """In how many documents each licence word occurs; at most one row per word of the licences."""
    known = sorted({w for phrase in [*NAMES, *(s for _, s, _ in STATEMENTS)] for w in phrase.split()})
    found = words.select(F.explode(F.array_intersect("words", F.array(*map(F.lit, known)))).alias("word"))
    return dict.fromkeys(known, 0) | {r.word: r["count"] for r in found.groupBy("word").count().collect()}


def _places(phrase: list[str], anchor: int, share: float, key: list[str]) -> Column:
    """Starts of ``phrase`` (words from 0) around each place of its word number ``anchor``."""
    begins = F.transform(F.filter("hits", lambda at: F.get("words", at) == phrase[anchor]), lambda at: at - anchor)
    begins = F.filter(begins, lambda at: at >= 0)
    if share == 1:
        return F.filter(begins, lambda at: F.slice("words", at + 1, len(phrase)) == F.array(*map(F.lit, phrase)))
    first = next(i for i in range(len(phrase)) if phrase[i : i + len(key)] == key)
    begins = F.filter(begins, lambda at: F.slice("words", at + first + 1, len(key)) == F.array(*map(F.lit, key)))

    def agreeing(at: Column) -> Column:
        return reduce(Column.__add__, (F.coalesce((F.get("words", at + i) == w).cast("int"), F.lit(0)) for i, w in enumerate(phrase)))

    return F.filter(begins, lambda at: agreeing(at) >= share * len(phrase))


def scan_licences(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score) for every ``docs(doc_id, text)`` row.

    ``n_base`` counts all places of the licence names, ``first_word`` and
    ``last_word`` are the smallest and largest start among them (null without
    any).  ``labels`` adds those of longer statements.  ``score`` is 1 for a
    named licence, 0.9 for a statement alone, else 0.  Null texts have no words.
    """
    words = docs.select(F.col("doc_id").cast("bigint"), words_of(F.col("text")).alias("words"))
    seen_in = _rarity(words)

    def anchor(phrase: list[str], within: list[str]) -> int:
        at = min((i for i, w in enumerate(phrase) if w in within), key=lambda i: (seen_in[phrase[i]], i))
        return at

    names = [(label, p := phrase.split(), anchor(p, p)) for phrase, label in NAMES.items()]
    statements = [(label, p := phrase.split(), k := key.split(), anchor(p, k)) for label, phrase, key in STATEMENTS]
    rare = sorted({p[a] for _, p, a in names} | {p[a] for _, p, _, a in statements})
    hits = F.when(F.arrays_overlap("words", F.array(*map(F.lit, rare))), F.filter(
        F.sequence(F.lit(0), F.size("words") - 1), lambda at: F.get("words", at).isin(rare))).otherwise(F.array().cast("array<int>"))
    found = words.withColumn("hits", hits)
    listed = F.size("hits") > 0
    none = F.array().cast("array<int>")
    named = [F.when(listed, _places(p, a, 1, p)).otherwise(none).alias(f"name_{i}") for i, (_, p, a) in enumerate(names)]
    stated = [F.when(listed, F.size(_places(p, a, LEAST_SHARE, k)) > 0).otherwise(False).alias(f"statement_{i}")
              for i, (_, p, k, a) in enumerate(statements)]
    found = found.select("doc_id", F.size("words").cast("bigint").alias("n_words"), *named, *stated)
    places = F.concat(*(f"name_{i}" for i in range(len(names))))
    base = [F.when(F.size(f"name_{i}") > 0, F.lit(label)) for i, (label, _, _) in enumerate(names)]
    more = [F.when(F.col(f"statement_{i}"), F.lit(label)) for i, (label, *_) in enumerate(statements)]

    def joined(labels: list[Column]) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.array_compact(F.array(*labels)))), ",")

    return found.select(
        "doc_id", "n_words", F.size(places).cast("bigint").alias("n_base"),
        F.array_min(places).cast("bigint").alias("first_word"), F.array_max(places).cast("bigint").alias("last_word"),
        joined(base).alias("base_labels"), joined(base + more).alias("labels"),
        F.when(F.size(places) > 0, 1.0).when(reduce(Column.__or__, (F.col(f"statement_{i}") for i in range(len(statements)))), 0.9).otherwise(0.0).alias("score"))

"""Find licence notices by a positional index of rare words.

The index holds licence texts as word lists, each with a key phrase that must stand in a file for
the licence to count.  How rare the words are is counted over the whole corpus.  A file can
name a licence only if it holds all words of the key phrase, so of the licence words in a file the LOOKUPS
rarest of each such phrase are looked up: where they stand in the file, moved by where they stand in the text, must
agree.  At these places the key phrase is verified word by word, and the share of the text's words that stand in
their places is the score.

Everything happens within the row of a document, so no group of rows can grow hot.

Defined results: a null text has no words; repeated rows get equal results; without
a notice the labels are empty and the score is 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetframe.llm.frames import let, plain_words
from fleetframe.session import read_table

#: Rarest words of a key phrase that are looked up in a file.
LOOKUPS = 3

#: (label, key phrase, text) without case and punctuation; the first four name a licence outright, the others are wordings that imply one.
NAMED = [
    ("gpl", "gnu general public license",
     "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("apache", "apache license", "licensed under the apache license version 2 0"),
    ("cc-by", "cc by", "licensed under cc by 4 0"),
    ("mit", "mit license", "released under the mit license"),
]
IMPLIED = [
    ("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    ("lgpl", "gnu lesser general public license", "under the terms of the gnu lesser general public license as published by"),
    ("agpl", "gnu affero general public license", "under the terms of the gnu affero general public license as published by"),
    ("mpl", "mozilla public license",
     "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not distributed with this file you can obtain one at"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy",
     "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software "
     "to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense "
     "and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions "
     "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software "
     "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability "
     "fitness for a particular purpose and noninfringement in no event shall the authors or copyright holders be liable for any claim damages or "
     "other liability whether in an action of contract tort or otherwise arising from out of or in connection with the software or the use or "
     "other dealings in the software"),
    ("bsd", "redistribution and use in source and binary forms",
     "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met "
     "1 redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer "
     "2 redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the "
     "documentation and or other materials provided with the distribution"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose",
     "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above "
     "copyright notice and this permission notice appear in all copies the software is provided as is and the author disclaims all warranties with "
     "regard to this software including all implied warranties of merchantability and fitness in no event shall the author be liable for any special "
     "direct indirect or consequential damages or any damages whatsoever resulting from loss of use data or profits whether in an action of contract "
     "negligence or other tortious action arising out of or in connection with the use or performance of this software"),
    ("zlib", "this software is provided as is without any express or implied warranty",
     "this software is provided as is without any express or implied warranty in no event will the authors be held liable for any damages arising "
     "from the use of this software permission is granted to anyone to use this software for any purpose including commercial applications and to "
     "alter it and redistribute it freely subject to the following restrictions"),
    ("unlicense", "free and unencumbered software released into the public domain",
     "this is free and unencumbered software released into the public domain anyone is free to copy modify publish use compile sell or distribute "
     "this software either in source code form or as a compiled binary for any purpose commercial or non commercial and by any means"),
]


def document_frequency(docs: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """In how many rows of ``docs`` each word of the notices occurs: one count per word of the index."""
    known = F.array_intersect(plain_words(F.col("text")), F.array(*map(F.lit, vocabulary)))
    return {r["word"]: r["count"] for r in docs.select(F.explode(known).alias("word")).groupBy("word").count().collect()}


def postings(frequency: dict[str, int]) -> tuple[Column, list[str]]:
    """The index and its words: per licence text its rarest key words with their places ``at`` in the key phrase, and where the text begins before it."""
    rows, rare = [], set()
    for named, (label, key, text) in [(True, x) for x in NAMED] + [(False, x) for x in IMPLIED]:
        key, text = key.split(), text.split()
        at = sorted(range(len(key)), key=lambda i: (frequency.get(key[i], 0), i))[:LOOKUPS]
        before = next(i for i in range(len(text)) if text[i:i + len(key)] == key)
        rare.update(key[i] for i in at)
        rows.append(F.struct(F.lit(label).alias("label"), F.lit(named).alias("named"), F.array(*(F.struct(F.lit(key[i]).alias("word"), F.lit(i).alias("at")) for i in at)).alias("rare"),
                             F.lit(before).alias("before"), F.lit(key).alias("key"), F.lit(text).alias("text")))
    return F.array(*rows), sorted(rare)


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words`` and ``places`` (label, named, start, score), one per
    verified notice, for every row of ``docs`` (``doc_id``, ``text``)."""
    index, rare = postings(document_frequency(docs, sorted({w for _, key, _ in NAMED + IMPLIED for w in key.split()})))

    def starts(words: Column, t: Column) -> Column:
        """Where the key phrase would begin by each of its rare words, as far as all agree."""
        by_word = lambda p: F.transform(F.filter(F.transform(words, lambda w, i: F.struct(w.alias("word"), i.alias("i"))), lambda h: h["word"] == p["word"]), lambda h: h["i"] - p["at"])
        return F.aggregate(F.slice(t["rare"], 2, LOOKUPS), by_word(t["rare"][0]), lambda agreed, p: F.array_intersect(agreed, by_word(p)))

    def verified(words: Column, t: Column) -> Column:
        in_place = lambda start: F.size(F.filter(F.transform(t["text"], lambda w, j: w == F.get(words, start - t["before"] + j)), lambda same: same)) / F.size(t["text"])
        stands = lambda start: (start >= 0) & (F.slice(words, F.greatest(start, F.lit(0)) + 1, F.size(t["key"])) == t["key"])
        return F.transform(F.filter(starts(words, t), stands), lambda start: F.struct(t["label"].alias("label"), t["named"].alias("named"), start.alias("start"), in_place(start).alias("score")))

    def places(words: Column) -> Column:
        present = F.array_intersect(F.lit(rare), words)
        possible = let(present, lambda p: F.filter(index, lambda t: F.forall(t["rare"], lambda r: F.array_contains(p, r["word"]))))
        return F.flatten(F.transform(possible, lambda t: verified(words, t)))

    found = let(plain_words(F.col("text")), lambda w: F.struct(F.size(w).cast("long").alias("n_words"), places(w).alias("places")))
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licences named or implied in every document, with the places of the named ones."""
    named = F.filter("places", lambda p: p["named"])
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    starts = F.transform(named, lambda p: p["start"].cast("long"))
    return scan(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", F.size(named).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(named).alias("base_labels"), labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["score"])), F.lit(0.0)).alias("score"))

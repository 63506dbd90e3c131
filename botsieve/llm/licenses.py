"""Finds licence notices in documents.

Any run of words can be a notice: a line, part of one, or many lines. It is compared with
licence templates by the Dice coefficient of their word pairs. For a coefficient of t, a
document must hold t / (2 - t) of a template's pairs, so a first pass looks for the longest
pairs of each template, and only documents with enough of them are searched for passages.
All work is done with built-in column functions.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botsieve.sources.tables import read_table

BROADCAST_BIGRAMS = 500_000   # templates with no more bigrams than this are sent to every task
LEAST_INSIDE = 3              # a shorter template, such as a title, must fill its line: a mention is no notice

# Usual wordings of licence notices, by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "This work is licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Released under the Apache License 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "This work is licensed under the MIT License"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC0-1.0", "Released under CC0 1.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
]

# Names that notices and title lines use, by SPDX identifier.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "Zlib": ["zlib License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU LGPL v2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU LGPL v3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU AGPL v3"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "EPL-2.0": ["Eclipse Public License, version 2.0", "Eclipse Public License 2.0"],
}
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
TAGGED = ["0BSD", "AGPL-3.0", "Apache-2.0", "Artistic-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "CC0-1.0", "EPL-1.0", "EPL-2.0",
          "EUPL-1.2", "GFDL-1.3", "GPL-1.0", "GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "MIT", "MIT-0", "MPL-1.1",
          "MPL-2.0", "Unlicense", "WTFPL", "Zlib"]


def license_templates() -> list[tuple[str, str]]:
    """Notices, title lines, SPDX tags, file headers and full texts, each with its SPDX identifier."""
    found = list(NOTICES)
    for license_id, names in NAMES.items():
        for name in names:
            found += [(license_id, f"{start} the {name}") for start in ("Licensed under", "Released under", "This work is licensed under")]
            found.append((license_id, name))
    found += [("MIT", "The MIT License (MIT)"), ("Apache-2.0", "Apache License Version 2.0, January 2004")]
    tags = list(TAGGED)
    for version, region in (("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
        for short, name in CREATIVE_COMMONS.items():
            license_id = f"CC-{short}-{version}"
            tags.append(license_id)
            found += [(license_id, text) for text in (
                f"Licensed under CC {short} {version}", f"This work is licensed under CC {short} {version}", f"CC {short} {version}",
                f"This work is licensed under a Creative Commons {name} {version} {region} License",
                f"Creative Commons {name} {version} {region}", f"https://creativecommons.org/licenses/{short}/{version}/")]
    for tag in tags:
        later = ("", "-only", "-or-later") if "GPL" in tag or "GFDL" in tag else ("",)
        found += [(tag, f"SPDX-License-Identifier: {tag}{end}") for end in later]
    for file in resources.files("botsieve.llm").joinpath("license_texts").iterdir():
        found.append((file.name.removesuffix(".txt").removesuffix(".header"), file.read_text(encoding="utf-8")))
    return sorted(set(found))


def words_of(text: Column) -> Column:
    """Runs of letters and digits in lower case."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def pairs_of(words: Column) -> Column:
    """Pairs of neighbouring words, in order."""
    n = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, n), F.slice(words, 2, n), lambda a, b: F.concat_ws(" ", a, b))


def _prepared(templates: DataFrame, similarity: float) -> DataFrame:
    """Each template's distinct pairs, those that occur once in it first and in order."""
    share = similarity / (2 - similarity)
    return (templates.select("license_id", pairs_of(words_of(F.col("text"))).alias("pairs")).where(F.size("pairs") > 0)
            .distinct().withColumn("key", F.xxhash64("license_id", "pairs"))
            .select("*", F.posexplode("pairs").alias("at", "pair"))
            .groupBy("key", "license_id", "pair").agg(F.min("at").alias("at"), F.count("*").alias("times"))
            .groupBy("key", "license_id").agg(
                F.sort_array(F.collect_list(F.struct((F.col("times") > 1).alias("again"), "at", "pair"))).alias("held"))
            .select("key", "license_id", F.col("held.pair").alias("template"), F.size("held").alias("n"),
                    F.size(F.filter("held", lambda h: ~h["again"])).alias("singles"),
                    F.when(~F.col("held")[0]["again"], F.col("held")[0]["at"]).otherwise(0).alias("lead"))
            .withColumn("need", F.ceil(F.col("n") * share - 1e-9).cast("int")))


def _documents_to_search(docs: DataFrame, known: DataFrame, hint) -> DataFrame:
    """Ids with the keys of the templates of which they may hold enough pairs."""
    spare = F.col("n") - F.col("need")      # so many pairs of the template a notice may lack
    more = F.least("need", F.ceil(F.col("need") / 4).cast("int") + 4)
    longest = F.sort_array(F.transform("template", lambda p: F.struct((-F.length(p)).alias("l"), p.alias("pair"))))
    marks = known.select("key", more.alias("more"), F.explode(F.slice(longest, 1, spare + more)["pair"]).alias("pair"))
    return (docs.select("id", F.explode(F.array_distinct(pairs_of(words_of(F.col("body"))))).alias("pair"))
            .join(hint(marks), "pair").groupBy("id", "key").agg(F.count("*").alias("marks"), F.first("more").alias("more"))
            .where(F.col("marks") >= F.col("more")).groupBy("id").agg(F.collect_list("key").alias("keys"))
            .withColumnRenamed("id", "held_by"))


def _passages(similarity: float) -> Column:
    """First and last pair of the passages of ``pairs`` that are most like ``template``.

    A pair that the template has counts 2 - t, any other -t. A passage of coefficient t or
    more then sums to at least t times the template's size, so the runs with the largest
    sums are looked for. A run ends when its sum is used up or when the template begins anew.
    """
    t, size = similarity, F.col("n")
    hits = F.filter(F.transform("pairs", lambda x, i: F.struct(i.alias("p"), F.array_position("template", x).cast("int").alias("q"))),
                    lambda h: h["q"] > 0)
    run = "struct<start:int,last:int,sum:double,best:double,end:int,low:int,top:int,done:array<struct<start:int,end:int>>>"

    def closed(s: Column) -> Column:
        return F.when(s["end"] - s["start"] + 1 >= F.col("need"),
                      F.concat(s["done"], F.array(F.struct(s["start"].alias("start"), s["end"].alias("end"))))).otherwise(s["done"])

    def step(s: Column, h: Column) -> Column:
        p, q = h["p"], h["q"]
        left = s["sum"] - t * (p - s["last"] - 1)
        single = q <= F.col("singles")
        anew = single & (q <= s["top"]) & ((s["best"] >= t * size) | (q <= s["low"]))
        lead = F.when(anew & (q == 1), F.least(F.col("lead"), p - s["end"] - 1)).otherwise(0)
        first = (2 - t) * (lead + 1)
        mark = F.when(single, q).otherwise(0)
        total = left + (2 - t)
        better = total > s["best"]
        return F.when((left <= 0) | anew, F.struct(
            (p - lead).alias("start"), p.alias("last"), first.alias("sum"), first.alias("best"), p.alias("end"),
            mark.alias("low"), mark.alias("top"), closed(s).alias("done")).cast(run)).otherwise(F.struct(
                s["start"].alias("start"), p.alias("last"), total.alias("sum"), F.greatest(total, s["best"]).alias("best"),
                F.when(better, p).otherwise(s["end"]).alias("end"), F.when(s["low"] == 0, mark).otherwise(s["low"]).alias("low"),
                F.greatest(s["top"], mark).alias("top"), s["done"].alias("done")).cast(run))

    none = F.expr(f"cast(named_struct('start', 0, 'last', -1, 'sum', 0, 'best', 0, 'end', -1, 'low', 0, 'top', 0, "
                  f"'done', array()) as {run})")
    return F.aggregate(hits, none, step, closed)


def _line_of(word: Column) -> Column:
    """The line that holds a word, counted from 1, the word's place in it and the line's number of words."""
    start = F.struct(F.lit(0).alias("line"), word.cast("int").alias("place"), F.lit(0).alias("words"))
    return F.aggregate("line_words", start, lambda s, n: F.when(s["place"] < s["words"], s).otherwise(F.struct(
        (s["line"] + 1).alias("line"), (s["place"] - s["words"]).alias("place"), n.alias("words"))))


def _without_overlaps(found: DataFrame) -> DataFrame:
    """Of passages that share words, the one with most of its template's pairs, then the most similar."""
    order = Window.partitionBy("id").orderBy("start", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    ranked = F.struct((-F.col("both")).alias("b"), (-F.col("dice")).alias("d"), "license_id", "start", "end", "line_no")
    taken = F.aggregate(F.sort_array(F.collect_set(ranked)), F.filter(F.collect_set(ranked), lambda x: F.lit(False)),
                        lambda kept, x: F.when(F.exists(kept, lambda k: (k["start"] <= x["end"]) & (x["start"] <= k["end"])), kept)
                        .otherwise(F.concat(kept, F.array(x))))
    return (found.withColumn("apart", F.when(F.col("start") <= before, 0).otherwise(1))
            .withColumn("cluster", F.sum("apart").over(order)).groupBy("id", "cluster").agg(taken.alias("taken"))
            .select("id", F.explode("taken").alias("best")))


def find_notices(docs: DataFrame, templates: DataFrame, similarity: float = 0.8,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence notices in the texts: id, line_no, license_id and dice.

    ``templates`` has license_id and text; a licence may have several. ``line_no`` is the line
    on which the notice begins, counted from 1; 0 stands for a whole text of several lines that
    is itself a notice. A line may hold several notices. Where templates match the same words,
    the one with most pairs in common is reported, then the most similar, then the smallest
    license_id. Templates of fewer than four words are found only where they fill whole lines.

    Null and empty texts hold no notice, nor do single words. Repeated rows are reported once,
    and templates that are null or too short are never found.
    """
    known = _prepared(templates, similarity)
    small = (known.agg(F.sum("n")).first()[0] or 0) <= BROADCAST_BIGRAMS
    hint = F.broadcast if small else (lambda table: table)      # else rows meet through a shuffle
    # rows without an id are told apart by their text
    own = F.struct(F.col(id_col).alias("id"), F.when(F.col(id_col).isNull(), F.sha2(text_col, 256)).alias("text"))
    rows = docs.select(own.alias("id"), F.col(text_col).alias("body"))
    keys = _documents_to_search(rows, known, hint)
    lines = F.transform(F.split("body", "\n"), words_of)
    passages = (rows.join(keys, F.col("id") == F.col("held_by")).select("id", "keys", lines.alias("lines"))
                .select("id", "keys", F.transform("lines", F.size).alias("line_words"), pairs_of(F.flatten("lines")).alias("pairs"))
                .select("id", "line_words", "pairs", F.explode("keys").alias("key")).join(hint(known), "key")
                .select("*", F.inline(_passages(similarity))))
    distinct = F.array_distinct(F.slice("pairs", F.col("start") + 1, F.col("end") - F.col("start") + 1))
    found = (passages.withColumn("passage", distinct).withColumn("both", F.size(F.array_intersect("passage", "template")))
             .withColumn("dice", 2 * F.col("both") / (F.size("passage") + F.col("n"))).where(F.col("dice") >= similarity)
             .withColumn("first", _line_of(F.col("start"))).withColumn("final", _line_of(F.col("end") + 1)))
    fills = (F.col("first.place") == 0) & (F.col("final.place") == F.col("final.words") - 1)
    whole = (F.col("start") == 0) & (F.col("end") == F.size("pairs") - 1) & (F.col("first.line") < F.col("final.line"))
    found = (found.where((F.col("n") >= LEAST_INSIDE) | fills)
             .select("id", "start", "end", "license_id", "both", "dice", F.when(whole, 0).otherwise(F.col("first.line")).alias("line_no")))
    return _without_overlaps(found).select(F.col("id.id").alias(id_col), "best.line_no", "best.license_id", (-F.col("best.d")).alias("dice"))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents, with its line and licence."""
    templates = spark.createDataFrame(license_templates(), "license_id string, text string")
    return find_notices(read_table(spark, folder, "documents").select("doc_id", "text"), templates)

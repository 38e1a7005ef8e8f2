"""Near-duplicate detection by Jaccard similarity of title word pairs.

An exact set-similarity join with prefix filtering: tokens are ordered by
global frequency (rarest first), and two sets with Jaccard >= t must share a
token among the first |s| - ceil(t |s|) + 1 of each. Only those prefix
tokens are joined, with a length filter, and every candidate is verified
with the exact Jaccard value, so no true pair is missed and no pair below
the threshold is reported. Rare tokens keep the join groups small; pairs
of identical titles are emitted because they are part of the answer.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def title_tokens(title: Column) -> Column:
    """Distinct word pairs of a lower-cased title without tags; a one-word title is its word."""
    text = F.regexp_replace(F.lower(F.regexp_replace(title, r"<[^>]*>", " ")), r"[^\p{L}\p{N}]+", " ")
    words = F.filter(F.split(F.trim(text), " "), lambda w: w != "")
    pairs = F.transform(
        F.sequence(F.lit(0), F.size(words) - 2), lambda i: F.concat(F.get(words, i), F.lit(" "), F.get(words, i + 1))
    )
    return F.array_distinct(F.when(F.size(words) == 1, words).when(F.size(words) > 1, pairs).otherwise(F.array()))


def jaccard_pairs(items: DataFrame, id_col: str, tokens_col: str, threshold: float = 0.8) -> DataFrame:
    """(id_a, id_b, jaccard) for id_a < id_b with Jaccard >= threshold of the token sets.

    Equal sets are joined once, under their smallest id, and expanded to all
    their ids at the end.
    """
    members = items.select(
        F.col(id_col).alias("id"), F.array_sort(tokens_col).alias("tokens")
    ).filter(F.size("tokens") > 0)
    distinct = members.groupBy("tokens").agg(F.min("id").alias("class"))
    members = members.join(distinct, "tokens").select("id", "class")
    similar = _distinct_set_pairs(distinct, "class", "tokens", threshold)
    same = distinct.select(F.col("class").alias("id_a"), F.col("class").alias("id_b"), F.lit(1.0).alias("jaccard"))
    a = members.select(F.col("class").alias("id_a"), F.col("id").alias("a"))
    b = members.select(F.col("class").alias("id_b"), F.col("id").alias("b"))
    pairs = similar.unionByName(same).join(a, "id_a").join(b, "id_b")
    once = (F.col("id_a") != F.col("id_b")) | (F.col("a") < F.col("b"))
    return pairs.filter(once).select(F.least("a", "b").alias("id_a"), F.greatest("a", "b").alias("id_b"), "jaccard")


def _distinct_set_pairs(items: DataFrame, id_col: str, tokens_col: str, threshold: float = 0.8) -> DataFrame:
    """The same for items whose token sets all differ."""
    t = Fraction(str(threshold))
    num, den = t.numerator, t.denominator
    sets = items.select(F.col(id_col).alias("id"), F.col(tokens_col).alias("tokens")).filter(F.size("tokens") > 0)
    sets = sets.withColumn("n", F.size("tokens"))
    flat = sets.select("id", "n", F.explode("tokens").alias("tok"))
    freq = flat.groupBy("tok").agg(F.count(F.lit(1)).alias("f"))
    # ceil(t * n) in integers; the prefix keeps n - ceil(t n) + 1 rarest tokens.
    need = F.floor((F.col("n") * num + den - 1) / den)
    ranked = flat.join(freq, "tok").withColumn(
        "r", F.row_number().over(Window.partitionBy("id").orderBy("f", "tok"))
    )
    prefix = ranked.filter(F.col("r") <= F.col("n") - need + 1).select("id", "n", "tok")
    a, b = prefix.alias("a"), prefix.alias("b")
    cand = (
        a.join(b, (F.col("a.tok") == F.col("b.tok")) & (F.col("a.id") < F.col("b.id")))
        .filter(F.col("b.n") * den >= F.col("a.n") * num)
        .filter(F.col("a.n") * den >= F.col("b.n") * num)
        .select(F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"))
        .distinct()
    )
    sa = sets.select(F.col("id").alias("id_a"), F.col("tokens").alias("ta"))
    sb = sets.select(F.col("id").alias("id_b"), F.col("tokens").alias("tb"))
    scored = cand.join(sa, "id_a").join(sb, "id_b").withColumn(
        "jaccard",
        F.size(F.array_intersect("ta", "tb")).cast("double") / F.size(F.array_union("ta", "tb")).cast("double"),
    )
    inter = F.size(F.array_intersect("ta", "tb"))
    union = F.size(F.array_union("ta", "tb"))
    return scored.filter(inter * den >= union * num).select("id_a", "id_b", "jaccard")

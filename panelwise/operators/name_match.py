"""One-to-one matching of two lists of names by the pieces they share."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwise.session import shared_dir


@F.pandas_udf(T.ArrayType(T.StringType()))
def name_pieces(names: pd.Series) -> pd.Series:
    """Distinct runs of three characters of each name, in lower case, without accents and punctuation."""

    def pieces(name: str | None) -> list[str]:
        letters = "".join(c for c in unicodedata.normalize("NFKD", (name or "").lower()) if not unicodedata.combining(c))
        plain = re.sub(r"[\W_]+", " ", f" {letters} ")
        return sorted({plain[i : i + 3] for i in range(len(plain) - 2)})

    return names.map(pieces)


def name_similarity(left: DataFrame, right: DataFrame, code: str, name: str) -> DataFrame:
    """Similarity of every pair of names that share a piece: the weight of shared pieces over that of all pieces of both.

    A piece weighs ln(N / m) if m of the N names of both lists hold it, so
    pieces that all names hold join no pairs.
    """
    sides = left.select(code, name, F.lit(0).alias("_side")).unionByName(right.select(code, name, F.lit(1).alias("_side")))
    pieces = sides.select(code, "_side", F.explode(name_pieces(name)).alias("_piece"))
    names = sides.count()
    weights = pieces.groupBy("_piece").agg(F.log(F.lit(float(names)) / F.count("*")).alias("_weight")).where("_weight > 0")
    weighed = pieces.join(weights, "_piece")
    whole = weighed.groupBy(code, "_side").agg(F.sum("_weight").alias("_whole"))
    a = weighed.where("_side = 0").select(F.col(code).alias("_a"), "_piece", "_weight")
    b = weighed.where("_side = 1").select(F.col(code).alias("_b"), "_piece")
    shared = a.join(b, "_piece").groupBy("_a", "_b").agg(F.sum("_weight").alias("_shared"))
    of_a = whole.where("_side = 0").select(F.col(code).alias("_a"), F.col("_whole").alias("_whole_a"))
    of_b = whole.where("_side = 1").select(F.col(code).alias("_b"), F.col("_whole").alias("_whole_b"))
    similarity = F.round(F.col("_shared") / (F.col("_whole_a") + F.col("_whole_b") - F.col("_shared")), 6)
    return shared.join(of_a, "_a").join(of_b, "_b").select("_a", "_b", similarity.alias("similarity"))


def match_names(left: DataFrame, right: DataFrame, code: str, name: str) -> DataFrame:
    """Every row of ``left`` with its match in ``right``: the most similar pair is matched first, then the next among the rest.

    Pairs that are each other's best are matched at once, which gives the same
    matches in a few passes.  Ties go to the smaller code of ``left``, then of
    ``right``.  Rows that are left without a similar name have NULLs.
    """
    shared_dir(left.sparkSession)
    place = F.struct((-F.col("similarity")).alias("order"), "_a", "_b")
    pairs = name_similarity(left, right, code, name).where("similarity > 0").checkpoint()
    matches = pairs.limit(0)
    while not pairs.isEmpty():
        best_a = pairs.groupBy("_a").agg(F.min(place).alias("_best")).select("_best.*")
        best_b = pairs.groupBy("_b").agg(F.min(place).alias("_best")).select("_best.*")
        found = best_a.join(best_b, ["_a", "_b", "order"], "left_semi").select("_a", "_b", (-F.col("order")).alias("similarity")).checkpoint()
        matches = matches.unionByName(found)
        pairs = pairs.join(found.select("_a"), "_a", "left_anti").join(found.select("_b"), "_b", "left_anti").select("_a", "_b", "similarity").checkpoint()
    named = right.select(F.col(code).alias("_b"), F.col(name).alias("matched_name"))
    found = matches.join(named, "_b").select(F.col("_a").alias(code), F.col("_b").alias("matched_code"), "matched_name", "similarity")
    return left.select(code, name).join(found, code, "left")

"""Personal data in texts, and the terms that give it away.

Emails, IP addresses, card and phone numbers are found by their form.  The words
of the same texts are then judged by what the corpus says about them: a term whose
presence leaves at most one bit of doubt about a protected entity discloses it.
In terms of information, the pointwise mutual information of term and entity
comes within one bit of the entity's own information content.

One or two texts say little about a term.  What they lack is taken from terms of
the same kind that occur more often: where most capitalised words that repeat give
an entity away, a capitalised word that is seen once does so too, while an
ordinary word stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelwise.llm.common import stored, tables

# Possessive repetition and the look behind keep matching linear in long runs;
# the leftmost non-overlapping matches are those of the plain patterns.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
# A text without this cannot match.
NEEDS = {"email": "@", "ip": "[0-9]\\.[0-9]", "card": "[0-9][\\x20-]?[0-9]", "phone": "\\+[0-9]"}
IP_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
# Terms are runs of letters; emails are matched as wholes, so that no part of them is taken for a term.
WORD = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++|\p{L}{3,}"
DOUBT_BITS = 1.0
# The experience with a kind of terms weighs as much as so many texts.
KIND_WEIGHT = 3


def _valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    n = F.length(digits)
    return (
        F.when(kind == 0, True)
        .when(kind == 1, value.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$"))
        .when(kind == 2, n.between(13, 19) & F.call_function("luhn_check", digits))
        .otherwise(n.between(9, 15))
    )


def entities(documents: DataFrame) -> DataFrame:
    """One row for each match by form, and one without ``kind`` for each document without any.

    Columns: ``row`` (tells repeated ids apart), ``doc_id``, ``digest`` of the
    text, ``kind`` (its number), ``start`` and ``stop`` in code points, and
    ``value``.  A null text is empty.
    """
    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def matches(kind: int, name: str) -> Column:
        pattern = PATTERNS[name]
        found = F.arrays_zip(F.split("text", pattern, -1).alias("gap"), F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("value"))
        described = F.transform(
            found,
            lambda m, i: F.struct(
                F.lit(kind).alias("kind"),
                i.alias("place"),
                F.char_length(m["gap"]).cast("long").alias("gap"),
                m["value"].alias("value"),
            ),
        )
        return F.when(F.col("text").rlike(NEEDS[name]), described).otherwise(F.array().cast("array<struct<kind:int,place:int,gap:bigint,value:string>>"))

    cut = rows.select("row", "doc_id", F.xxhash64("text").alias("digest"), F.inline_outer(F.concat(*(matches(i, k) for i, k in enumerate(PATTERNS)))))
    order = Window.partitionBy("row", "kind").orderBy("place")
    length = F.coalesce(F.char_length("value"), F.lit(0))
    stop = F.sum(F.col("gap") + length).over(order.rowsBetween(Window.unboundedPreceding, 0))
    placed = cut.repartition("row").withColumn("stop", stop).withColumn("start", F.col("stop") - length)
    valid = F.col("value").isNotNull() & _valid(F.col("kind"), F.col("value"))
    # A document keeps one row where nothing is valid, so that it is reported too.
    return placed.select(
        "row", "doc_id", "digest", *(F.when(valid, F.col(c)).alias(c) for c in ("kind", "start", "stop", "value"))
    ).withColumn("spare", F.row_number().over(Window.partitionBy("row").orderBy(F.col("kind").isNull()))).where("kind is not null or spare = 1").drop("spare")


def _words(text: str) -> Column:
    """The words of a text, without those in emails."""
    return F.filter(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: ~w.contains("@"))


def _with_group(rows: DataFrame, item: str) -> DataFrame:
    """``digest`` and ``group`` of items in several texts; items that occur in the same texts are one group."""
    texts = F.sum(F.xxhash64("digest").cast("decimal(38,0)"))
    groups = rows.groupBy(item).agg(F.count("*").alias("n"), texts.alias("sum")).where("n > 1")
    return rows.join(groups.select(item, F.xxhash64("n", "sum").alias("group")), item)


def _doubt(together: Column, texts: Column, rate: Column | None = None) -> Column:
    """Bits of doubt about an entity that is in ``together`` of the ``texts`` with a term.

    Without the ``rate`` at which terms of its kind disclose entities, one more
    text is counted that has the term alone.
    """
    share = together / (texts + 1) if rate is None else (together + KIND_WEIGHT * rate) / (texts + KIND_WEIGHT)
    return -F.log2(share)


def telling_terms(texts: DataFrame, held: DataFrame) -> DataFrame:
    """The terms that disclose an entity, in column ``term``.

    ``texts`` has ``digest`` and ``text`` of all documents, ``held`` the
    different pairs of ``digest`` and ``value`` of texts with entities.  Copies
    of a text count once.
    """
    # How often each term is in a text with entities, and its kind: always capitalised, or spelled in an email of the text.
    holders = texts.join(held.select("digest").distinct(), "digest", "left_semi")
    beside = holders.select("digest", F.explode(F.array_distinct(_words("text"))).alias("word")).groupBy("digest", F.lower("word").alias("term"))
    beside = stored(beside.agg(F.min(F.col("word") != F.lower("word")).alias("capital")), "entity-terms")
    spelled = held.where(F.col("value").contains("@")).select("digest", F.explode(F.regexp_extract_all(F.lower("value"), F.lit(r"\p{L}{3,}"), F.lit(0))).alias("term"))
    near = beside.join(spelled.distinct().withColumn("spelled", F.lit(True)), ["digest", "term"], "left")
    near = near.groupBy("term").agg(F.count("*").alias("near"), F.min("capital").alias("capital"), F.max(F.coalesce("spelled", F.lit(False))).alias("spelled"))

    # How many different texts have the term: copies share the weight of one.  Tasks add up their own texts first.
    copies = stored(texts.groupBy("digest").agg(F.count("*").alias("copies")).where("copies > 1"), "copied-texts")
    weighed = texts.join(copies, "digest", "left").select(F.explode(F.array_distinct(F.transform(_words("text"), F.lower))).alias("term"), (1 / F.coalesce("copies", F.lit(1))).alias("weight"))
    counts = weighed.groupBy("term").agg(F.round(F.sum("weight")).cast("long").alias("texts"))
    terms = stored(near.join(counts, "term"), "entity-term-counts")

    # The entity that a term is most often with.  Only terms that are mostly in texts with entities can disclose one.
    often = beside.join(terms.where((F.col("near") > 1) & (_doubt(F.col("near"), F.col("texts"), F.lit(1)) <= DOUBT_BITS)).select("term"), "term", "left_semi")
    grouped = stored(_with_group(often, "term").select("digest", "term", "group"), "entity-term-groups")
    entities_ = _with_group(held, "value").select("digest", F.col("group").alias("entities")).distinct()
    together = grouped.select("digest", "group").distinct().join(entities_, "digest").groupBy("group", "entities").count()
    most = grouped.select("term", "group").distinct().join(together.groupBy("group").agg(F.max("count").alias("most")), "group").select("term", "most")
    judged = stored(terms.join(most, "term", "left").withColumn("most", F.coalesce("most", F.lit(1))), "judged-terms")

    # A word spelled in an email is taken to disclose it until the corpus says otherwise.
    seen = judged.where("texts > 1").groupBy("capital", "spelled").agg(F.count("*").alias("n"), F.count_if(_doubt(F.col("most"), F.col("texts")) <= DOUBT_BITS).alias("telling"))
    known = judged.join(seen, ["capital", "spelled"], "left")
    rate = (F.coalesce("telling", F.lit(0)) + F.col("spelled").cast("int")) / (F.coalesce("n", F.lit(0)) + 1)
    return known.where(_doubt(F.col("most"), F.col("texts"), rate) <= DOUBT_BITS).select("term")


def disclosing_terms(documents: DataFrame, found: DataFrame) -> DataFrame:
    """``doc_id``, ``digest`` and ``terms`` (``kind``, ``start``, ``stop``) of documents with terms that disclose an entity.

    A disclosing term is found wherever it occurs, also in texts without the entity.
    """
    text = F.coalesce("text", F.lit(""))
    texts = documents.select("doc_id", F.xxhash64(text).alias("digest"), text.alias("text"))
    held = stored(found.where("kind is not null").select("digest", "value").distinct(), "entity-texts")
    telling = stored(telling_terms(texts.select("digest", "text"), held), "disclosing-terms")
    words = texts.select("digest", F.explode(F.transform(_words("text"), F.lower)).alias("term"))
    hit = stored(words.join(telling, "term", "left_semi").select("digest").distinct(), "disclosing-texts")

    gaps = F.transform(F.split("text", WORD, -1), lambda g: F.char_length(g).cast("long"))
    cut = F.arrays_zip(gaps.alias("gap"), F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("word"))
    rows = texts.withColumn("row", F.monotonically_increasing_id()).join(hit, "digest", "left_semi")
    placed = rows.select("row", "doc_id", "digest", F.posexplode(cut).alias("place", "m")).select("row", "doc_id", "digest", "place", "m.*")
    length = F.char_length("word")
    order = Window.partitionBy("row").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    placed = placed.withColumn("stop", F.sum(F.col("gap") + F.coalesce(length, F.lit(0))).over(order)).withColumn("term", F.lower("word"))
    span = F.struct(F.lit(len(PATTERNS)).alias("kind"), (F.col("stop") - length).alias("start"), "stop")
    return placed.join(telling, "term", "left_semi").groupBy("doc_id", "digest").agg(F.collect_set(span).alias("terms"))


def spans(documents: DataFrame) -> DataFrame:
    """``row``, ``doc_id``, ``digest`` and ``spans`` (``kind``, ``start``, ``stop``, in this order) of every document."""
    found = stored(entities(documents), "entities")
    terms = disclosing_terms(documents, found).withColumnsRenamed({"doc_id": "id", "digest": "hash"})
    span = F.when(F.col("kind").isNotNull(), F.struct("kind", "start", "stop"))
    by_form = found.groupBy("row", "doc_id", "digest").agg(F.collect_list(span).alias("spans"))
    joined = by_form.join(terms, by_form.doc_id.eqNullSafe(terms.id) & (by_form.digest == terms.hash), "left")
    every = F.when(F.col("terms").isNull(), F.col("spans")).otherwise(F.concat("spans", "terms"))
    return joined.select("row", "doc_id", "digest", F.array_sort(every).alias("spans"))


def _listed(found: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["stop"])), ",")


def _number(kind: int) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data and of disclosing terms in every document."""
    found = spans(tables(spark, root, "documents")[0])
    counts = [_number(i).alias(f"n_{k}") for i, k in enumerate(PATTERNS)]
    base = F.filter("spans", lambda s: s["kind"] < len(PATTERNS))
    return found.select("doc_id", *counts, F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def sanitised(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """``documents`` with entities generalised to their kind, as in ``<email>``, and disclosing terms removed.

    Other columns stay as they are; where spans overlap, the first goes whole
    and the rest of the next with it.
    """
    labels = F.array(*(F.lit(f"<{k}>") for k in PATTERNS), F.lit(""))
    found = spans(documents).where(F.size("spans") > 0).dropDuplicates(["doc_id", "digest"]).select(F.col("doc_id").alias("id"), "digest", "spans")
    rows = documents.select(F.struct("*").alias("doc"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("hash"))
    joined = rows.join(found, rows["doc.doc_id"].eqNullSafe(found.id) & (rows.hash == found.digest), "left")
    text = F.col("doc.text")

    def step(done: Column, s: Column) -> Column:
        gap = F.substring(text, (done["at"] + 1).cast("int"), F.greatest(s["start"] - done["at"], F.lit(0)).cast("int"))
        label = F.when(s["stop"] > done["at"], labels[s["kind"]]).otherwise("")
        return F.struct(F.greatest(done["at"], s["stop"]).alias("at"), F.concat(done["out"], F.array(gap, label)).alias("out"))

    in_order = F.array_sort("spans", lambda a, b: F.when(a["start"] != b["start"], F.signum(a["start"] - b["start"]).cast("int")).otherwise((a["kind"] - b["kind"]).cast("int")))
    cut = F.aggregate(in_order, F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("out")), step)
    rest = F.substring(text, (F.col("cut.at") + 1).cast("int"), F.length(text))
    clean = F.when(F.col("spans").isNull(), text).otherwise(F.concat(F.array_join("cut.out", ""), rest))
    return joined.withColumn("cut", F.when(F.col("spans").isNotNull(), cut)).select(F.col("doc").withField("text", clean).alias("doc")).select("doc.*")

"""Author name disambiguation.

A name's *form* is its lowercased, whitespace-normalized spelling. Its *signature* is a blocking
key made of the form's first character and last word. A form that starts with an initial is *short*
and may refer to any full form with the same signature.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperpulse.operators.sizing import join_per_key
from paperpulse.sources.workspace import materialize

_MENTION_KEY = ["id", "signature"]


def resolved_names(papers: DataFrame) -> DataFrame:
    """Return ``(id, name, author, outcome)`` for each distinct raw author name on each paper.

    A candidate's support is the number of the paper's other signatures it has ever co-occurred
    with. Full forms have the outcome ``full``. A short form is ``resolved`` if a single candidate
    has the highest support. Otherwise it is left unchanged and marked ``ambiguous``, or
    ``unmatched`` if it has no candidates.
    """
    names = _extract_author_names(papers)
    full_names = names.filter("NOT is_short").select(*_MENTION_KEY, "form")
    signature_stats = materialize(
        full_names.groupBy("signature").agg(
            F.min("form").alias("only_form"),
            (F.min("form") < F.max("form")).alias("is_contested"),
        )
    )
    ambiguous_signatures = signature_stats.filter("is_contested").select("signature")
    short_names = names.filter("is_short")
    best_candidates = _select_best_candidates(
        short_names.join(ambiguous_signatures, "signature")
        .select(*_MENTION_KEY)
        .distinct(),
        full_names.join(ambiguous_signatures, "signature"),
        names.selectExpr("id", "signature AS companion").distinct(),
    )
    resolved_form = F.when(F.col("is_contested"), F.col("winner")).otherwise(
        F.col("only_form")
    )
    outcome = (
        F.when(F.col("is_contested").isNull(), "unmatched")
        .when(resolved_form.isNull(), "ambiguous")
        .otherwise("resolved")
    )
    resolutions = join_per_key(
        short_names.join(signature_stats, "signature", "left"),
        best_candidates,
        _MENTION_KEY,
        "left",
    ).select(
        "id",
        "name",
        F.coalesce(resolved_form, "form").alias("author"),
        outcome.alias("outcome"),
    )
    return resolutions.union(
        names.filter("NOT is_short").select("id", "name", "form", F.lit("full"))
    )


def _extract_author_names(papers: DataFrame) -> DataFrame:
    form = F.array_join(
        F.regexp_extract_all(F.lower("name"), F.lit(r"[^\x20\x09-\x0D]+"), 0), " "
    )
    signature = F.concat(F.substring("form", 1, 1), F.substring_index("form", " ", -1))
    return materialize(
        papers.select("id", F.explode("author").alias("name"))
        .dropna()
        .distinct()
        .withColumn("form", form)
        .withColumns(
            {
                "signature": signature,
                "is_short": F.col("form").rlike(r"\A\p{L}\.( |\z)"),
            }
        )
    ).filter("form != ''")


def _select_best_candidates(
    mentions: DataFrame, full_names: DataFrame, coauthors: DataFrame
) -> DataFrame:
    """Return each mention's candidate with the highest positive support as ``winner``; null on ties.

    Mentions are joined to candidates on a shared co-author, so candidates with zero support are
    never generated, however many authors share the signature.
    """

    def join_coauthors(df: DataFrame) -> DataFrame:
        return df.join(coauthors, "id").filter("companion != signature")

    mentions, coauthors = materialize(mentions), materialize(coauthors)
    candidates = join_coauthors(full_names.join(mentions, "signature", "left_semi"))
    support = (
        join_coauthors(mentions)
        .join(candidates.drop("id").distinct(), ["signature", "companion"])
        .groupBy(*_MENTION_KEY, "form")
        .count()
    )
    min_top_form = F.min(F.struct(-F.col("count"), "form"))["form"]
    max_top_form = F.max(F.struct("count", "form"))["form"]
    return support.groupBy(*_MENTION_KEY).agg(
        F.when(min_top_form == max_top_form, min_top_form).alias("winner")
    )

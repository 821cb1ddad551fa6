"""Author productivity, turnover and co-authorship graph analysis.

All papers are included, regardless of author count. Names are matched exactly, except in
``resolve_author_names``, which identifies variants of the same name.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paperpulse.dataset import Dataset
from paperpulse.functions.stats import round_for_ranking
from paperpulse.graphs.coauthors import coauthor_summary
from paperpulse.graphs.components import with_component
from paperpulse.graphs.random_walk import with_stationary_scores, with_unique_id
from paperpulse.operators.authorship import authorships
from paperpulse.operators.families import with_family
from paperpulse.operators.names import resolved_names
from paperpulse.operators.ranking import top_per_group
from paperpulse.operators.series import filter_dated_papers
from paperpulse.operators.sizing import join_per_key
from paperpulse.sources.workspace import materialize


def top_authors(spark: SparkSession, data_dir: str, *, top_n: int = 20) -> DataFrame:
    """Return each family's top authors, splitting each paper's credit evenly among its authors."""
    data = Dataset(spark, data_dir)
    author_stats = (
        authorships(with_family(data.papers, data.families), ["family"])
        .groupBy("family", "author")
        .agg(
            F.count("*").alias("papers"),
            F.sum(1 / F.col("team_size")).alias("credit"),
            F.count_if("is_lead").alias("first_authored"),
        )
    )
    order_by = [round_for_ranking("credit").desc(), F.desc("papers")]
    ranked = top_per_group(author_stats, ["family"], order_by, "author", top_n)
    return ranked.select(
        "family", "rank", "author", "papers", "credit", "first_authored"
    )


def author_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, continuing and returning authors per family and year.

    ``from_elsewhere`` counts new authors who previously published outside the family.
    """
    data = Dataset(spark, data_dir)
    year = F.col("year")
    prev_active_year = F.col("last_year_here")
    return (
        with_family(
            filter_dated_papers(data.papers), data.families, keep_outsiders=True
        )
        .select("family", "year", F.explode("author").alias("author"))
        .filter("author IS NOT NULL")
        .distinct()
        .withColumn("debut", F.min(year).over(Window.partitionBy("author")))
        .withColumn(
            "last_year_here",
            F.lag(year).over(Window.partitionBy("author", "family").orderBy(year)),
        )
        .filter("family IS NOT NULL")
        .groupBy("family", "year")
        .agg(
            F.count("*").alias("active"),
            F.count_if(prev_active_year.isNull()).alias("newcomers"),
            F.count_if(prev_active_year == year - 1).alias("continuing"),
            F.count_if(prev_active_year < year - 1).alias("returned"),
            F.count_if(prev_active_year.isNull() & (F.col("debut") < year)).alias(
                "from_elsewhere"
            ),
        )
    )


def resolve_author_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve whitespace, case and initials-only name variants to one canonical ``author``.

    Uses co-authors to disambiguate and returns one row per paper and raw name. ``outcome`` is
    ``full`` if no resolution is needed, otherwise ``resolved``, ``ambiguous`` or ``unmatched``.
    """
    return resolved_names(Dataset(spark, data_dir).papers)


def closest_coauthors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's co-author count and most frequent co-author."""
    return coauthor_summary(authorships(Dataset(spark, data_dir).papers))


def coauthor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the co-authorship graph.

    Each author is linked to the paper's lexicographically smallest name, one edge per authorship.
    """
    edges = authorships(Dataset(spark, data_dir).papers)
    edges = materialize(edges.select("author", "smallest_name"))
    # Attribute each paper to its smallest author name so it is counted once in its component.
    authors = edges.groupBy("author").agg(
        F.expr("count_if(author = smallest_name) AS anchored")
    )
    authors = materialize(with_component(authors, "author", edges))
    component_sizes = authors.groupBy("component").agg(
        F.count("*").alias("members"), F.sum("anchored").alias("papers")
    )
    authors_with_sizes = join_per_key(authors, component_sizes, "component")
    return authors_with_sizes.select("author", "component", "members", "papers")


def author_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's centrality in the co-authorship graph, normalized to a mean of 1.

    Uses a random walk on the bipartite author-paper graph, so a large team propagates no more
    weight than a small one and author pairs are never generated.
    """
    paper_authors = materialize(
        authorships(Dataset(spark, data_dir).papers).select("id", "author")
    )
    authors = with_unique_id(
        paper_authors.groupBy("author").agg(F.count("*").alias("papers"))
    )
    papers = with_unique_id(
        paper_authors.groupBy("id").agg(F.count("*").alias("team_size")), "paper"
    )
    edges = paper_authors.join(authors, "author").join(papers, "id")
    edges = materialize(edges.select("node", "papers", "paper", "team_size"))
    transitions = [
        edges.selectExpr("node AS source", "paper AS target", "1 / papers AS chance"),
        edges.selectExpr(
            "paper AS source", "node AS target", "1 / team_size AS chance"
        ),
    ]
    nodes = authors.withColumn("mean_papers", authors.select(F.avg("papers")).scalar())
    scores = with_stationary_scores(
        nodes, F.col("papers") / F.col("mean_papers"), transitions
    )
    return scores.selectExpr("author", "papers", "score AS influence")

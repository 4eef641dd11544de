"""Video game sales: headline totals, releases per year, genre and publisher rankings, regional mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.aggregates import top_k
from tessera.sources.csv import read_csv
from tessera.sources.schemas import GAME_TITLES
from tessera.sources.tables import read_table

REGIONS = ["na_sales", "eu_sales", "jp_sales", "other_sales"]


def titles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "game_titles")


def headline(df: DataFrame) -> DataFrame:
    """Total global sales and the best-selling row (ties to the smallest rank), in one aggregate."""
    row = F.struct("rank", "name", "platform", "genre", "publisher", "global_sales")
    a = df.agg(F.sum("global_sales").alias("total"), F.max_by(row, F.when(F.col("global_sales").isNotNull(),
               F.struct(F.col("global_sales"), -F.col("rank")))).alias("best"))
    return a.select(
        F.col("total").alias("total_global_sales"), F.col("best.rank").alias("top_rank"), F.col("best.name").alias("top_name"),
        F.col("best.platform").alias("top_platform"), F.col("best.genre").alias("top_genre"),
        F.col("best.publisher").alias("top_publisher"), F.col("best.global_sales").alias("top_global_sales"))


def releases_per_year(df: DataFrame) -> DataFrame:
    return df.where(F.col("year").isNotNull()).groupBy(F.col("year").cast("int").alias("year")).agg(
        F.count(F.lit(1)).cast("bigint").alias("releases"))


def sales_by_genre(df: DataFrame) -> DataFrame:
    return df.where(F.col("genre").isNotNull()).groupBy("genre").agg(
        F.coalesce(F.sum("global_sales"), F.lit(0.0)).alias("global_sales"))


def top_publishers(df: DataFrame, k: int = 10) -> DataFrame:
    g = df.where(F.col("publisher").isNotNull()).groupBy("publisher").agg(
        F.count(F.lit(1)).cast("bigint").alias("titles"), F.coalesce(F.sum("global_sales"), F.lit(0.0)).alias("global_sales"))
    return top_k(g, [F.col("global_sales").desc(), F.col("publisher").asc()], k, "rank_no").select(
        "rank_no", "publisher", "titles", "global_sales")


def region_mix(df: DataFrame) -> DataFrame:
    g = df.where(F.col("platform").isNotNull()).groupBy("platform").agg(
        *[F.coalesce(F.sum(F.coalesce(F.col(r), F.lit(0.0))), F.lit(0.0)).alias(r) for r in REGIONS])
    total = sum((F.col(r) for r in REGIONS[1:]), F.col(REGIONS[0]))
    return g.select("platform", *REGIONS, *[
        F.when(total != 0, F.col(r) * 100.0 / total).alias(r.replace("_sales", "_pct")) for r in REGIONS])


def read_latin1_titles(spark: SparkSession, path: str) -> DataFrame:
    """Game titles from headed ISO-8859-1 CSV files, with the table's declared schema."""
    return read_csv(spark, path, GAME_TITLES, encoding="latin1")


def run_games_headline(spark: SparkSession, root: str) -> DataFrame:
    return headline(titles(spark, root))


def run_games_per_year(spark: SparkSession, root: str) -> DataFrame:
    return releases_per_year(titles(spark, root))


def run_games_sales_by_genre(spark: SparkSession, root: str) -> DataFrame:
    return sales_by_genre(titles(spark, root))


def run_games_top_publishers(spark: SparkSession, root: str) -> DataFrame:
    return top_publishers(titles(spark, root))


def run_games_region_mix(spark: SparkSession, root: str) -> DataFrame:
    return region_mix(titles(spark, root))


# ----------------------------------------------------------------- reference SQL (DuckDB, over views named by table)

GAMES_HEADLINE_SQL = """
SELECT (SELECT SUM(global_sales) FROM game_titles) AS total_global_sales, rank AS top_rank, name AS top_name,
       platform AS top_platform, genre AS top_genre, publisher AS top_publisher, global_sales AS top_global_sales
FROM game_titles WHERE global_sales IS NOT NULL ORDER BY global_sales DESC, rank LIMIT 1"""
GAMES_PER_YEAR_SQL = """
SELECT CAST(year AS INTEGER) AS year, CAST(COUNT(*) AS BIGINT) AS releases FROM game_titles WHERE year IS NOT NULL GROUP BY 1"""
GAMES_SALES_BY_GENRE_SQL = """
SELECT genre, COALESCE(SUM(global_sales), 0.0) AS global_sales FROM game_titles WHERE genre IS NOT NULL GROUP BY 1"""
GAMES_TOP_PUBLISHERS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY global_sales DESC, publisher COLLATE "binary") AS INTEGER) AS rank_no, publisher, titles, global_sales
FROM (SELECT publisher, CAST(COUNT(*) AS BIGINT) AS titles, COALESCE(SUM(global_sales), 0.0) AS global_sales
      FROM game_titles WHERE publisher IS NOT NULL GROUP BY 1 ORDER BY global_sales DESC, publisher COLLATE "binary" LIMIT 10) t"""
GAMES_REGION_MIX_SQL = """
WITH g AS (SELECT platform, SUM(COALESCE(na_sales, 0)) AS na_sales, SUM(COALESCE(eu_sales, 0)) AS eu_sales,
                  SUM(COALESCE(jp_sales, 0)) AS jp_sales, SUM(COALESCE(other_sales, 0)) AS other_sales
           FROM game_titles WHERE platform IS NOT NULL GROUP BY 1)
SELECT platform, na_sales, eu_sales, jp_sales, other_sales,
       CASE WHEN na_sales + eu_sales + jp_sales + other_sales <> 0 THEN 100.0 * na_sales / (na_sales + eu_sales + jp_sales + other_sales) END AS na_pct,
       CASE WHEN na_sales + eu_sales + jp_sales + other_sales <> 0 THEN 100.0 * eu_sales / (na_sales + eu_sales + jp_sales + other_sales) END AS eu_pct,
       CASE WHEN na_sales + eu_sales + jp_sales + other_sales <> 0 THEN 100.0 * jp_sales / (na_sales + eu_sales + jp_sales + other_sales) END AS jp_pct,
       CASE WHEN na_sales + eu_sales + jp_sales + other_sales <> 0 THEN 100.0 * other_sales / (na_sales + eu_sales + jp_sales + other_sales) END AS other_pct
FROM g"""

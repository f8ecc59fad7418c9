"""Post jobs: projection, counts and language reports, tokens and
features, clustering and scoring."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import clustering
from kestrel.operators import posts as ops
from kestrel.session import run_folder
from kestrel.sources.streams import stream_table
from kestrel.sources.tables import read_table
from kestrel.streaming.posts import archive_from, read_archive

K, DIM, SEED = 20, 128, clustering.SEED


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collected posts, one row per id."""
    return ops.distinct_posts(read_table(spark, data_dir, "posts"))


def project_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.project_posts(posts(spark, data_dir))


def post_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.post_count(read_table(spark, data_dir, "posts", ["id"]))


def top_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_languages(posts(spark, data_dir))


def language_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.language_share(top_languages(spark, data_dir)).drop("rank")


def language_report(all_posts: DataFrame) -> DataFrame:
    top = ops.top_languages(all_posts)
    share = ops.language_share(top)
    total = ops.post_count(all_posts).scalar()
    return share.select("rank", "lang", "posts", "pct", total.alias("total_posts"))


def post_language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return language_report(posts(spark, data_dir))


def run_post_language_report(spark: SparkSession, archive_root: str, view: str = "posts") -> DataFrame:
    """Application body: read the archived JSON folders of every batch with
    the declared nested schema, register them as a view and report on it."""
    archived = read_archive(spark, archive_root)
    archived.createOrReplaceTempView(view)
    return language_report(ops.distinct_posts(spark.table(view)))


def preview_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.preview(read_table(spark, data_dir, "posts"))


def tokenize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.tokenize(posts(spark, data_dir))


def hashed_post_features(spark: SparkSession, data_dir: str, dim: int = DIM) -> DataFrame:
    return ops.hashed_features(tokenize_posts(spark, data_dir), dim)


def embedded_post_features(spark: SparkSession, data_dir: str, dim: int = DIM) -> DataFrame:
    features, _ = clustering.embedded_features(tokenize_posts(spark, data_dir), dim)
    return features.select("id", "lang", "features")


def fitted_hashed_model(spark: SparkSession, data_dir: str, k: int = K, dim: int = DIM):
    """K-means fitted on the hashed features, and those features (uncached:
    the cached training copy is released once the fit is done)."""
    features = hashed_post_features(spark, data_dir, dim)
    train = clustering.training_set(features)
    model = clustering.fit_kmeans(train, k, SEED)
    train.unpersist()
    return model, features


def fit_post_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    model, features = fitted_hashed_model(spark, data_dir)
    clustering.record_training(spark, run_folder(spark, "fit_post_clusters"), "hashed", model)
    return clustering.cluster_summary(spark, model, features)


def clustering_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    model, features = fitted_hashed_model(spark, data_dir)
    return clustering.clustering_cost(spark, model, features)


def saved_cluster_model(spark: SparkSession, data_dir: str, path: str, lang: str = "ja"):
    """Fit the hashed-feature model on the posts, save it at ``path`` and
    return ``(path, target)``: the cluster holding most ``lang`` posts
    (cluster 0 when no post has that language)."""
    all_posts = posts(spark, data_dir)
    clustering.save_model(clustering.fit_pipeline(all_posts, "hashed", DIM, K), path)
    scored = clustering.score(clustering.load_model(path), all_posts)
    best = clustering.cluster_for_language(scored, lang).first()
    return path, (best.prediction if best else 0)


def assign_post_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the model, load it back, and score every post."""
    all_posts = posts(spark, data_dir)
    path = f"{run_folder(spark, 'assign_post_clusters')}/model"
    clustering.save_model(clustering.fit_pipeline(all_posts, "hashed", DIM, K), path)
    return clustering.score(clustering.load_model(path), all_posts)


def cluster_for_language(spark: SparkSession, data_dir: str, lang: str = "ja") -> DataFrame:
    return clustering.cluster_for_language(assign_post_clusters(spark, data_dir), lang)


def search_clusterings(spark: SparkSession, data_dir: str) -> DataFrame:
    return clustering.search_clusterings(spark, tokenize_posts(spark, data_dir))


def train_model(spark: SparkSession, all_posts: DataFrame, model_path: str,
                ks=(10, 20, 40, 50), dims=(64, 128, 256), lang: str = "ja") -> DataFrame:
    """Search the grid, refit the cheapest setting as one pipeline (features
    and k-means together) and save it at ``model_path``, with its training
    cost and the cluster holding most ``lang`` posts. Returns the grid with
    the chosen row marked, and that cluster as ``target`` (null if no post has
    the language)."""
    grid = clustering.search_clusterings(spark, ops.tokenize(all_posts), ks, dims).cache()
    best = grid.orderBy(F.col("cost").asc(), F.col("k").asc(), F.col("dim").asc()).first()
    model = clustering.fit_pipeline(all_posts, best.kind, best.dim, best.k)
    clustering.save_model(model, model_path)
    found = clustering.cluster_for_language(clustering.score(model, all_posts), lang).first()
    target = found.prediction if found else None
    clustering.record_training(spark, model_path, best.kind, model.stages[-1], lang, target)
    chosen = (F.col("k") == best.k) & (F.col("dim") == best.dim)
    return (grid.withColumn("chosen", chosen).withColumn("target", F.lit(target).cast("int"))
            .withColumn("model_path", F.lit(model_path)))


def train_post_cluster_model(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{run_folder(spark, 'train_post_cluster_model')}/model"
    return train_model(spark, posts(spark, data_dir), path)


def prepare_live_filter(spark: SparkSession, archive_root: str, folder: str, lang: str = "ja",
                        ks=(10, 20, 40, 50), dims=(64, 128, 256)) -> DataFrame:
    """From archived posts to a live filter: write their language report, train
    and save the cluster model, and report its clusters with the one to pass.

    ``folder`` receives ``language_report`` and ``model``. Returns one row per
    cluster that holds a post: kind, k, dim, cluster, posts, lang_posts and
    target."""
    archived = ops.distinct_posts(read_archive(spark, archive_root))
    language_report(archived).write.parquet(f"{folder}/language_report")
    train_model(spark, archived, f"{folder}/model", ks, dims, lang)
    scored = clustering.score(clustering.load_model(f"{folder}/model"), archived)
    clusters = scored.groupBy(F.col("prediction").alias("cluster")).agg(
        F.count(F.lit(1)).alias("posts"), F.count(F.when(F.col("lang") == lang, 1)).alias("lang_posts"))
    training = clustering.training_record(spark, f"{folder}/model").first()
    return clusters.select(
        F.lit(training.kind).alias("kind"), F.lit(training.k).alias("k"), F.lit(training.dim).alias("dim"),
        "cluster", "posts", "lang_posts", F.col("cluster").eqNullSafe(F.lit(training.target)).alias("target"))


def build_live_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the post stream, then prepare a live filter from the archive."""
    folder = run_folder(spark, "build_live_filter")
    archive_from(spark, stream_table(spark, data_dir, "posts"), f"{folder}/archive", f"{folder}/checkpoint")
    return prepare_live_filter(spark, f"{folder}/archive", folder)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Train and save the post cluster model")
    parser.add_argument("--posts", required=True, help="archived JSON root")
    parser.add_argument("--model", required=True, help="where to save the model")
    args = parser.parse_args(argv)
    from kestrel.session import build_session
    spark = build_session("train-post-clusters")
    archived = ops.distinct_posts(read_archive(spark, args.posts))
    train_model(spark, archived, args.model).show(truncate=False)


# --- Reference SQL (DuckDB) -------------------------------------------------

_POSTS = "SELECT DISTINCT ON (id) * FROM posts"

PROJECT_POSTS_SQL = f'SELECT id, "user".lang AS lang, "user".name AS name, text FROM ({_POSTS})'

POST_COUNT_SQL = "SELECT count(DISTINCT id) AS posts FROM posts"

TOP_LANGUAGES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY posts DESC, lang ASC NULLS LAST) AS INTEGER) AS rank, lang, posts
FROM (SELECT "user".lang AS lang, count(*) AS posts FROM ({_POSTS}) GROUP BY 1 HAVING count(*) >= 10)
ORDER BY posts DESC, lang ASC NULLS LAST LIMIT 10
"""

_SHARE = f"""
SELECT rank, lang, posts,
       CAST((posts * 20000 + total) // (2 * total) AS DOUBLE) / 100 AS pct
FROM (SELECT *, sum(posts) OVER () AS total FROM ({TOP_LANGUAGES_SQL}))
"""

LANGUAGE_SHARE_SQL = f"SELECT lang, posts, pct FROM ({_SHARE})"

POST_LANGUAGE_REPORT_SQL = f"""
SELECT rank, lang, posts, pct, (SELECT count(DISTINCT id) FROM posts) AS total_posts FROM ({_SHARE})
"""

PREVIEW_POSTS_SQL = f"""
SELECT id, created_at, "user".lang AS lang, "user".name AS name, text FROM ({_POSTS})
ORDER BY created_at, id LIMIT 10
"""

ARCHIVE_POSTS_SQL = _POSTS

COLLECT_POSTS_UNTIL_SQL = f"""
WITH p AS (SELECT *, epoch_us(created_at) // 10000000 AS iv FROM ({_POSTS})),
c AS (SELECT iv, sum(count(*)) OVER (ORDER BY iv) AS running FROM p GROUP BY iv),
cut AS (SELECT min(iv) AS iv FROM c WHERE running > 50000)
SELECT id, created_at, lang, text, "user" FROM p WHERE (SELECT iv FROM cut) IS NULL OR iv <= (SELECT iv FROM cut)
"""

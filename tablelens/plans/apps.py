"""App-store jobs: cleaning the four app tables, laying them out, and rating analyses.

``app_data`` holds one row per scraped listing, keyed by ``id``; privacy labels, genres
and policy links refer to it through ``app_table_id``. Cleaning removes every row whose
key repeats in its table (all copies, since a repeated scrape cannot be trusted), sets a
missing price to zero and upper-cases country codes. The analyses read the cleaned
tables, which are stored once per input version and then reused.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelens.functions.expressions import classify, ratio
from tablelens.operators.cleaning import (
    keep_first_per_key,
    purge_repeated_keys,
    rows_with_repeated_key,
    update,
)
from tablelens.operators.windows import top_k
from tablelens.sources.schemas import APP_KEYS
from tablelens.sources.storage import source_version
from tablelens.sources.tables import ensure_bucketed, ensure_clustered, load_known, stored_version

APP_TABLES = ("app_data", "app_privacy_labels", "app_genre", "app_policy")

FRIENDLY = "Privacy-Friendly"
NOT_FRIENDLY = "Non-Privacy-Friendly"


# ---------------------------------------------------------------------------------------
# Cleaning
# ---------------------------------------------------------------------------------------


def dedup_tables(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Purge repeated keys from each app table independently; NULL keys survive."""
    return {name: purge_repeated_keys(df, APP_KEYS[name]) for name, df in tables.items()}


def key_listing(tables: dict[str, DataFrame], keys: dict[str, Column]) -> DataFrame:
    """Stack ``table_name, key`` over several tables."""
    parts = [
        tables[name].select(F.lit(name).alias("table_name"), keys[name].cast("bigint").alias("key"))
        for name in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_keys_as_sentinel(tables: dict[str, DataFrame], sentinel: int = -1) -> DataFrame:
    """Each table's reference key (``app_id`` of app_data, ``app_table_id`` of the others)
    with NULL shown as ``sentinel``. Nothing is stored."""
    keys = {
        name: F.coalesce(F.col("app_id" if name == "app_data" else "app_table_id"), F.lit(sentinel))
        for name in tables
    }
    return key_listing(tables, keys)


def fill_price(apps: DataFrame) -> DataFrame:
    """A NULL price becomes 0.00."""
    return update(apps, {"price": F.lit(0).cast("decimal(10,2)")}, where=F.col("price").isNull())


def upper_country(apps: DataFrame) -> DataFrame:
    """Upper-case ``country_code``; NULL stays NULL and white space is kept."""
    return update(apps, {"country_code": F.upper(F.col("country_code"))})


def clean_tables(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Purge repeated keys from each table, then fill prices and upper-case countries."""
    out = dedup_tables(tables)
    if "app_data" in out:
        out["app_data"] = upper_country(fill_price(out["app_data"]))
    return out


def raw_tables(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    return {name: load_known(spark, location, name) for name in APP_TABLES}


def cleaned_tables(
    spark: SparkSession, location: str, names: Sequence[str] = APP_TABLES
) -> dict[str, DataFrame]:
    """The cleaned app tables, stored as new versions beside (never over) the raw ones.

    Each is written once per version of its own raw files and read back afterwards, so a
    job cleans the tables it asks for, and a new file of one leaves the others alone.
    """
    raw = {name: load_known(spark, location, name) for name in names}
    return {
        name: stored_version(
            spark, df, f"clean_{name}", "app-clean-v1", version=source_version(spark, raw[name], "app-clean-v1")
        )
        for name, df in clean_tables(raw).items()
    }


def layouts(tables: dict[str, DataFrame], buckets: int | None = None) -> dict[str, DataFrame]:
    """Six layouts of the cleaned tables: three bucketed by join key, three sorted by value."""
    apps = tables["app_data"]
    return {
        "apps_by_id": ensure_bucketed(apps, "apps_by_id", ["id"], buckets),
        "privacy_by_app": ensure_bucketed(
            tables["app_privacy_labels"], "privacy_by_app", ["app_table_id"], buckets
        ),
        "policy_by_app": ensure_bucketed(
            tables["app_policy"], "policy_by_app", ["app_table_id"], buckets
        ),
        "genres_by_genre_code": ensure_clustered(
            tables["app_genre"], "genres_by_genre_code", ["genre_code"]
        ),
        "apps_by_price": ensure_clustered(apps, "apps_by_price", ["price"]),
        "apps_by_purchases_rating": ensure_clustered(
            apps, "apps_by_purchases_rating", ["has_in_app_purchases", "user_rating_value"]
        ),
    }


# ---------------------------------------------------------------------------------------
# Analyses (inputs are the cleaned tables)
# ---------------------------------------------------------------------------------------


def _on_app(apps: DataFrame, other: DataFrame) -> Column:
    return apps["id"] == other["app_table_id"]


def rating_by_purchases(apps: DataFrame, privacy: DataFrame) -> DataFrame:
    """Mean rating by in-app purchase flag among apps that carry a privacy label."""
    joined = apps.join(privacy, _on_app(apps, privacy), "inner")
    return joined.groupBy(apps["has_in_app_purchases"]).agg(
        F.avg(apps["user_rating_value"]).alias("avg_rating")
    )


def rating_by_privacy(apps: DataFrame, privacy: DataFrame) -> DataFrame:
    """Mean rating of privacy-friendly apps (no tracking, no linked data) and all others;
    an app with no label or a NULL flag is not privacy-friendly."""
    joined = apps.join(privacy, _on_app(apps, privacy), "left")
    status = classify(
        (F.col("privacy_type_track") == 0) & (F.col("privacy_type_linked") == 0),
        FRIENDLY,
        NOT_FRIENDLY,
    ).alias("privacy_status")
    return joined.groupBy(status).agg(F.avg("user_rating_value").alias("avg_rating"))


def top_genres(apps: DataFrame, genres: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` genres with the highest mean rating, with their app counts."""
    agg = (
        apps.join(genres, _on_app(apps, genres), "inner")
        .groupBy("genre_code")
        .agg(F.count(apps["id"]).alias("app_count"), F.avg("user_rating_value").alias("avg_rating"))
    )
    return top_k(
        agg, k, [F.col("avg_rating").desc_nulls_last(), F.col("genre_code").asc_nulls_first()]
    )


def policy_coverage(apps: DataFrame, genres: DataFrame, policies: DataFrame) -> DataFrame:
    """Per genre: apps, apps with a policy link (empty or blank counts as present) and
    their share in percent, presented by share descending."""
    joined = apps.join(genres, _on_app(apps, genres), "inner").join(
        policies, _on_app(apps, policies), "left"
    )
    agg = joined.groupBy(genres["genre_code"]).agg(
        F.count(apps["id"]).alias("total_apps"),
        F.count("privacy_policy_url").alias("apps_with_policies"),
    )
    return agg.withColumn(
        "percentage_with_policies", ratio("apps_with_policies", "total_apps", 100.0)
    ).orderBy(F.col("percentage_with_policies").desc())


def data_collection(
    apps: DataFrame, genres: DataFrame, privacy: DataFrame, k: int = 20
) -> DataFrame:
    """The ``k`` genres whose labelled apps collect the most data (tracking plus linked
    flags), with their mean rating. A row with either flag NULL adds nothing."""
    joined = apps.join(genres, _on_app(apps, genres), "inner").join(
        privacy, _on_app(apps, privacy), "inner"
    )
    agg = joined.groupBy(genres["genre_code"]).agg(
        F.sum(F.col("privacy_type_track") + F.col("privacy_type_linked"))
        .cast("bigint")
        .alias("data_collected"),
        F.avg(apps["user_rating_value"]).alias("avg_rating"),
    )
    return top_k(
        agg, k, [F.col("data_collected").desc_nulls_last(), F.col("genre_code").asc_nulls_first()]
    )


def rating_quantiles_by_genre(
    apps: DataFrame, genres: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Per genre: rated apps, approximate lower quartile and median rating."""
    joined = apps.join(genres, _on_app(apps, genres), "inner")
    rating = F.col("user_rating_value")
    return joined.groupBy(genres["genre_code"]).agg(
        F.count(rating).alias("rated_apps"),
        F.percentile_approx(rating, 0.25, accuracy).alias("p25_rating"),
        F.percentile_approx(rating, 0.5, accuracy).alias("median_rating"),
    )


def price_tier_ratings(apps: DataFrame) -> DataFrame:
    """Apps, mean rating and rating volume of free and paid apps by in-app purchase flag."""
    tier = classify(F.col("price") == 0, "free", "paid").alias("price_tier")
    return apps.groupBy(tier, "has_in_app_purchases").agg(
        F.count(F.lit(1)).alias("apps"),
        F.avg("user_rating_value").alias("avg_rating"),
        F.sum("user_rating_count").alias("ratings"),
    )


def country_ratings(apps: DataFrame) -> DataFrame:
    """Apps, mean rating and share of paid apps per storefront country code."""
    return apps.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("apps"),
        F.avg("user_rating_value").alias("avg_rating"),
        ratio(F.count_if(F.col("price") > 0), F.count(F.lit(1))).alias("paid_share"),
    )


def genre_privacy_profile(apps: DataFrame, genres: DataFrame, privacy: DataFrame) -> DataFrame:
    """Per genre among labelled apps: how many track users, link data, and the share that
    does neither. NULL flags count as neither 1 nor 0."""
    joined = apps.join(genres, _on_app(apps, genres), "inner").join(
        privacy, _on_app(apps, privacy), "inner"
    )
    track, linked = F.col("privacy_type_track"), F.col("privacy_type_linked")
    return joined.groupBy(genres["genre_code"]).agg(
        F.count(F.lit(1)).alias("labelled_apps"),
        F.count_if(track == 1).alias("tracking_apps"),
        F.count_if(linked == 1).alias("linked_apps"),
        ratio(F.count_if((track == 0) & (linked == 0)), F.count(F.lit(1))).alias("friendly_share"),
    )


def developer_portfolio(apps: DataFrame, privacy: DataFrame) -> DataFrame:
    """Per developer (NULL developers form one group): listings, rated listings, mean
    rating, the share of paid listings, labelled listings and the privacy-friendly share
    among them, to see whether privacy practice follows the developer.

    Every listing counts, labelled or not (a left join to the labels). A listing is paid
    when its price is above zero, and privacy-friendly when it neither tracks nor links
    data; the friendly share is NULL for a developer without labelled listings. All
    measures combine on the map side, so a developer with most of the listings costs no
    more than any other.
    """
    joined = apps.join(privacy, _on_app(apps, privacy), "left")
    track, linked = F.col("privacy_type_track"), F.col("privacy_type_linked")
    labelled = F.count(privacy["app_table_id"])
    return joined.groupBy(apps["developer"]).agg(
        F.count(F.lit(1)).alias("apps"),
        F.count("user_rating_value").alias("rated_apps"),
        F.avg("user_rating_value").alias("avg_rating"),
        ratio(F.count_if(F.col("price") > 0), F.count(F.lit(1))).alias("paid_share"),
        labelled.alias("labelled_apps"),
        ratio(F.count_if((track == 0) & (linked == 0)), labelled).alias("friendly_share"),
    )


def apps_without_policy(apps: DataFrame, policies: DataFrame) -> DataFrame:
    """Apps (with an id) that have no usable policy link; NULL, empty and blank are unusable."""
    usable = policies.where(F.col("privacy_policy_url").rlike(r"\S")).select("app_table_id")
    return (
        apps.where(F.col("id").isNotNull())
        .join(usable, apps["id"] == usable["app_table_id"], "left_anti")
        .select("id", "app_id", "title")
    )


def rating_trend(ratings: DataFrame, genres: DataFrame) -> DataFrame:
    """Mean app rating per genre and quarter, and that of the apps rated in both quarters.

    An app's latest rating in a quarter counts. Comparing ``same_apps_now`` with
    ``same_apps_before`` leaves out newly listed apps, which shift the plain mean.
    """
    quarter = F.to_date(F.date_trunc("quarter", "scraped_on"))
    known = ratings.where("app_table_id IS NOT NULL AND scraped_on IS NOT NULL AND user_rating_value IS NOT NULL")
    latest = known.groupBy("app_table_id", quarter.alias("quarter_start")).agg(
        F.max(F.struct("scraped_on", "user_rating_count", "user_rating_value"))["user_rating_value"].alias("now")
    )
    # An app has one row per quarter here.
    per_app = Window.partitionBy("app_table_id").orderBy("quarter_start")
    follows = F.lag("quarter_start").over(per_app) == F.add_months("quarter_start", -3)
    latest = latest.withColumn("before", F.when(follows, F.lag("now").over(per_app)))
    return (
        latest.join(genres, "app_table_id")
        .groupBy("genre_code", "quarter_start")
        .agg(
            F.count(F.lit(1)).alias("apps"),
            F.avg("now").alias("avg_rating"),
            F.count("before").alias("same_apps"),
            F.avg("before").alias("same_apps_before"),
            F.avg(F.when(F.col("before").isNotNull(), F.col("now"))).alias("same_apps_now"),
        )
    )


# ---------------------------------------------------------------------------------------
# Jobs over a location holding the raw tables
# ---------------------------------------------------------------------------------------


def app_dedup(spark: SparkSession, location: str) -> DataFrame:
    """Surviving ``table_name, key`` pairs after purging repeated keys from each table."""
    purged = dedup_tables(raw_tables(spark, location))
    return key_listing(purged, {name: F.col(APP_KEYS[name]) for name in purged})


def app_null_keys(spark: SparkSession, location: str) -> DataFrame:
    return null_keys_as_sentinel(raw_tables(spark, location))


def app_fill_price(spark: SparkSession, location: str) -> DataFrame:
    return fill_price(load_known(spark, location, "app_data"))


def app_upper_country(spark: SparkSession, location: str) -> DataFrame:
    return upper_country(load_known(spark, location, "app_data"))


def app_clean_tables(spark: SparkSession, location: str) -> DataFrame:
    """Store cleaned versions of the four app tables; return cleaned ``app_data``."""
    return cleaned_tables(spark, location)["app_data"]


def app_layouts(spark: SparkSession, location: str) -> DataFrame:
    """Lay the cleaned tables out for joins and filters; count each layout read back."""
    laid = layouts(cleaned_tables(spark, location))
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("layout"), "row_count")
        for name, df in laid.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def app_keep_first_per_key(spark: SparkSession, location: str) -> DataFrame:
    return keep_first_per_key(load_known(spark, location, "app_data"), "id")


def app_rows_with_repeated_key(spark: SparkSession, location: str) -> DataFrame:
    return rows_with_repeated_key(load_known(spark, location, "app_data"), "id")


def app_rating_by_purchases(spark: SparkSession, location: str) -> DataFrame:
    t = cleaned_tables(spark, location, ["app_data", "app_privacy_labels"])
    return rating_by_purchases(t["app_data"], t["app_privacy_labels"])


def app_rating_by_privacy(spark: SparkSession, location: str) -> DataFrame:
    t = cleaned_tables(spark, location, ["app_data", "app_privacy_labels"])
    return rating_by_privacy(t["app_data"], t["app_privacy_labels"])


def app_top_genres(spark: SparkSession, location: str) -> DataFrame:
    t = cleaned_tables(spark, location, ["app_data", "app_genre"])
    return top_genres(t["app_data"], t["app_genre"])


def app_policy_coverage(spark: SparkSession, location: str) -> DataFrame:
    t = cleaned_tables(spark, location, ["app_data", "app_genre", "app_policy"])
    return policy_coverage(t["app_data"], t["app_genre"], t["app_policy"])


def app_data_collection(spark: SparkSession, location: str) -> DataFrame:
    t = cleaned_tables(spark, location, ["app_data", "app_genre", "app_privacy_labels"])
    return data_collection(t["app_data"], t["app_genre"], t["app_privacy_labels"])


def app_rating_quantiles_by_genre(spark: SparkSession, location: str) -> DataFrame:
    t = cleaned_tables(spark, location, ["app_data", "app_genre"])
    return rating_quantiles_by_genre(t["app_data"], t["app_genre"])


def app_price_tier_ratings(spark: SparkSession, location: str) -> DataFrame:
    return price_tier_ratings(cleaned_tables(spark, location, ["app_data"])["app_data"])


def app_country_ratings(spark: SparkSession, location: str) -> DataFrame:
    return country_ratings(cleaned_tables(spark, location, ["app_data"])["app_data"])


def app_genre_privacy_profile(spark: SparkSession, location: str) -> DataFrame:
    t = cleaned_tables(spark, location, ["app_data", "app_genre", "app_privacy_labels"])
    return genre_privacy_profile(t["app_data"], t["app_genre"], t["app_privacy_labels"])


def app_developer_portfolio(spark: SparkSession, location: str) -> DataFrame:
    t = cleaned_tables(spark, location, ["app_data", "app_privacy_labels"])
    return developer_portfolio(t["app_data"], t["app_privacy_labels"])


def app_apps_without_policy(spark: SparkSession, location: str) -> DataFrame:
    t = cleaned_tables(spark, location, ["app_data", "app_policy"])
    return apps_without_policy(t["app_data"], t["app_policy"])


def app_rating_trend(spark: SparkSession, location: str) -> DataFrame:
    genres = cleaned_tables(spark, location, ["app_genre"])["app_genre"]
    return rating_trend(load_known(spark, location, "app_ratings"), genres)

"""Find credentials in texts and tell live ones from widely copied examples.

Three patterns give the candidates. Their values are then counted over the whole corpus
by distinct owners and repositories: a value that many owners publish is an example from
a manual or a test fixture, and so is one that a few owners have copied into many
repositories. Every other value is probably live, but for placeholders, short plain words, and
hexadecimal text without a credential word. All work is done by DataFrame functions.

Null texts count as empty. A repeated row gets its own result. Rows with a null owner
count as one further owner.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.sources.storage import storage_root

# Kind, pattern, group holding the value, least length of that value; in listing order.
KINDS = (
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
LIVE = "live"
# Shorter values may be words, and parts of other words.
SHORT = 16
PLACEHOLDERS = (
    r"(?i)^(.)\1*$|example|sample|dummy|placeholder|change_?-?me|replace_?-?me|redacted|^your|^my_|^(test|default)[0-9]*$"
)


def _matches(text: Column, pattern: str, group: int) -> Column:
    """Array of (characters before the match since the last one, its length, its value)."""
    regex = F.lit(pattern)
    gaps = F.transform(F.split(text, pattern, -1), lambda s: F.length(s))
    whole = F.transform(F.regexp_extract_all(text, regex, F.lit(0)), lambda s: F.length(s))
    found = F.arrays_zip(
        F.slice(gaps, F.lit(1), F.size(whole)).alias("gap"),
        whole.alias("width"),
        F.regexp_extract_all(text, regex, F.lit(group)).alias("value"),
    )
    return F.when(F.regexp_like(text, regex), found)


def candidates(docs: DataFrame, id_col: str, text_col: str, owner_col: str, repo_col: str) -> tuple[DataFrame, DataFrame]:
    """Return the documents under a row number, and their credential spans.

    The first table has ``row, id, owner, repo``; the second adds ``kind, rank, start,
    stop, value`` for each candidate. Starts and ends count code points, ends exclusive.
    """
    storage_root(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = (
        docs.select(
            F.col(id_col).alias("id"),
            F.col(text_col).alias("text"),
            F.col(owner_col).cast("string").alias("owner"),
            F.col(repo_col).cast("string").alias("repo"),
        )
        .select(
            F.monotonically_increasing_id().alias("row"),
            "id",
            "owner",
            "repo",
            *(_matches(text, pattern, group).alias(kind) for kind, pattern, group, _ in KINDS),
        )
        .checkpoint()
    )
    spans = None
    for rank, (kind, _, _, least) in enumerate(KINDS):
        one = rows.select("row", "owner", "repo", F.posexplode(kind).alias("at", "m")).select(
            "row",
            "owner",
            "repo",
            F.lit(kind).alias("kind"),
            F.lit(rank).alias("rank"),
            F.lit(least).alias("least"),
            "at",
            "m.gap",
            "m.width",
            "m.value",
        )
        spans = one if spans is None else spans.unionByName(one)
    before = Window.partitionBy("row", "rank").orderBy("at")
    spans = (
        spans.withColumn("stop", F.sum(F.col("gap") + F.col("width")).over(before))
        .withColumn("start", F.col("stop") - F.col("width"))
        .where(F.length("value") >= F.col("least"))
        .select("row", "owner", "repo", "kind", "rank", "start", "stop", "value")
    )
    return rows.select("row", "id", "owner", "repo"), spans


def is_filler(value: Column) -> Column:
    """True for placeholders, and for short values that are a word as it is usually written."""
    written = value.rlike("^([A-Z]?[a-z]+|[A-Z]+)[.]?$")
    spoken = value.rlike("(?i)[aeiouy]") & ~value.rlike("(?i)[bcdfghjklmnpqrstvwxz]{5}")
    return value.rlike(PLACEHOLDERS) | ((F.length(value) < SHORT) & written & spoken)


def judge_ownership(spans: DataFrame, example_owners: int = 3, example_repos: int = 5) -> DataFrame:
    """Add ``n_owners``, ``n_repos`` and ``live`` to candidate spans.

    Hexadecimal text by itself is mostly a digest or a revision. It is live only as the value of a
    credential word, which has a span of its own. Another value is an example if ``example_owners`` have it, or if more than one owner has it in
    ``example_repos`` repositories; a single owner may use its own in any number of them.

    Values are counted by hash, first per owner and repository, so a value that a third
    of all rows share shrinks before it is shuffled.
    """
    keyed = spans.withColumn("value_hash", F.xxhash64("value"))
    owners = (
        keyed.groupBy("value_hash", "owner", "repo")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("value_hash")
        .agg(
            (F.count_distinct("owner") + F.max(F.col("owner").isNull().cast("int"))).alias("n_owners"),
            (F.count_distinct("repo") + F.max(F.col("repo").isNull().cast("int"))).alias("n_repos"),
        )
    )
    spread = (F.col("n_owners") >= example_owners) | ((F.col("n_owners") > 1) & (F.col("n_repos") >= example_repos))
    return keyed.join(owners, "value_hash").withColumn("live", (F.col("kind") != "hex") & ~spread & ~is_filler(F.col("value")))


def scan_credentials(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    owner_col: str = "source",
    repo_col: str = "source",
    example_owners: int = 3,
    example_repos: int = 5,
) -> DataFrame:
    """Return one row per document with its candidate spans and their standing.

    Columns: the id; ``spans``, an array of (start, rank, kind, stop, value, n_owners,
    live) ordered by start and then by kind as listed in ``KINDS``. The array is empty for
    texts without candidates.
    """
    rows, spans = candidates(docs, id_col, text_col, owner_col, repo_col)
    per_row = (
        judge_ownership(spans, example_owners, example_repos)
        .groupBy("row")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("start", "rank", "kind", "stop", "value", "n_owners", "live"))
            ).alias("spans")
        )
    )
    empty = F.array().cast(per_row.schema["spans"].dataType)
    return rows.join(per_row, "row", "left").select(
        F.col("id").alias(id_col), F.coalesce("spans", empty).alias("spans")
    )


def span_list(spans: Column, kind: Column | None = None) -> Column:
    """Comma-joined ``kind:start:end`` of a span array, in its order."""
    return F.array_join(
        F.transform(
            spans,
            lambda s: F.concat_ws(":", s["kind"] if kind is None else kind, s["start"], s["stop"]),
        ),
        ",",
    )


def credential_report(docs: DataFrame, **options) -> DataFrame:
    """Return counts per kind, a digest of the candidate spans, and all spans as text.

    ``spans`` repeats the span of each live credential under the kind ``live``.
    """
    found = scan_credentials(docs, **options)
    id_col = options.get("id_col", "doc_id")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    marked = F.transform(F.filter("spans", lambda s: s["live"]), lambda s: _as_live(s))
    names = ("start", "rank", "kind", "stop")
    base = F.transform("spans", lambda s: F.struct(*(s[name].alias(name) for name in names)))
    return found.select(
        id_col,
        *(count(kind).alias(f"n_{kind}") for kind, *_ in KINDS),
        F.sha2(span_list(F.col("spans")).cast("binary"), 256).alias("base_sha256"),
        span_list(F.sort_array(F.concat(base, F.array_distinct(marked)))).alias("spans"),
        F.size(F.array_distinct(marked)).cast("long").alias("n_live"),
    )


def _as_live(span: Column) -> Column:
    return F.struct(
        span["start"].alias("start"),
        F.lit(len(KINDS)).alias("rank"),
        F.lit(LIVE).alias("kind"),
        span["stop"].alias("stop"),
    )


def mask_credentials(docs: DataFrame, mask: str = "[credential]", **options) -> DataFrame:
    """Return the documents with each live credential's value replaced by ``mask``.

    Documents are matched by id; those that share an id, or have none, are cleaned of each
    other's values too. Short values are replaced only where they aren't part of a longer word
    or number. Columns stay as they are.
    """
    id_col, text_col = options.get("id_col", "doc_id"), options.get("text_col", "text")
    live = (
        scan_credentials(docs, **options)
        .select(F.col(id_col).alias("_id"), F.explode(F.filter("spans", lambda s: s["live"])).alias("_s"))
        .groupBy("_id")
        .agg(F.collect_set("_s.value").alias("_values"))
    )
    longest_first = F.transform(
        F.reverse(F.sort_array(F.transform("_values", lambda v: F.struct(F.length(v).alias("n"), v.alias("v"))))),
        lambda s: s["v"],
    )
    escaped = mask.replace("\\", "\\\\").replace("$", "\\$")
    alone = lambda v: F.concat(F.lit(r"(?<![A-Za-z0-9])\Q"), v, F.lit(r"\E(?![A-Za-z0-9])"))

    def replace(text: Column, value: Column) -> Column:
        short = F.regexp_replace(text, alone(value), F.lit(escaped))
        return F.when(F.length(value) < SHORT, short).otherwise(F.replace(text, value, F.lit(mask)))

    clean = F.when(
        F.col("_values").isNotNull(),
        F.aggregate(longest_first, F.col("_text"), replace),
    ).otherwise(F.col("_text"))
    rows = docs.select(F.struct("*").alias("_row"), F.col(id_col).alias("_of"), F.col(text_col).alias("_text"))
    cleaned = rows.join(live, F.col("_of").eqNullSafe(F.col("_id")), "left").withColumn("_clean", clean)
    return cleaned.select(*((F.col("_clean") if c == text_col else F.col("_row")[c]).alias(c) for c in docs.columns))

"""Rebuild conversations from messages that quote each other.

Lines that begin with ``>`` are quotes, one level for each mark. Quoted passages are the
lines of a quote without marks, upper case or extra white space. A message replies to the
earlier one of its channel that wrote a passage of its first level and has the most of its
quoted lines, each one level higher; of several such messages the latest counts. Where
nobody wrote a passage of the first level, the next deeper level that is known decides.
All work is done by DataFrame functions.

Rows that are equal in every column count once, and every other row is a message of its
own, also where several share a number. One without a channel is left out. A null text has
no passages. A message that quotes nothing known or has no number begins a conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.sources.storage import storage_root

MARKS = r"^\s*((?:>\s?)+)"


def quote_level(line: Column) -> Column:
    """Number of marks before a line."""
    return F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 1), r"\s", ""))


def own_text(text: Column) -> Column:
    """The text without quoted lines and the blank lines around them."""
    lines = F.filter(F.split(text, "\n"), lambda line: ~line.rlike(MARKS))
    return F.regexp_replace(F.array_join(lines, "\n"), r"^\s+|\s+$", "")


def passages(text: Column) -> Column:
    """Array of ``level, passage``, one for each different line that isn't blank."""
    plain = lambda line: F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, MARKS, "")), r"\s+", " "))
    lines = F.filter(F.split(text, "\n"), lambda line: plain(line) != "")
    return F.array_distinct(
        F.transform(lines, lambda line: F.struct(quote_level(line).alias("level"), F.xxhash64(plain(line)).alias("passage")))
    )


def line_keys(lines: Column | str, above: Column | int = 0) -> Column:
    """One hash for each line and its level, counted from ``above``."""
    return F.transform(lines, lambda line: F.xxhash64((line["level"] - above).cast("int"), line["passage"]))


def wanted_lines(messages: DataFrame) -> DataFrame:
    """Return ``channel, message, number, own, wanted`` for messages that quote a known one.

    ``wanted`` are the lines that the quoted message should have, ``own`` those of them that it
    should have written itself.
    """
    lines = messages.select("channel", "message", "number", F.explode("lines").alias("line")).select(
        "channel", "message", "number", "line.level", "line.passage"
    )
    first = lines.where("level = 0").groupBy("channel", "passage").agg(F.min("number").alias("first"))
    known = lines.where("level > 0").join(first, ["channel", "passage"]).where("first < number")
    nearest = known.groupBy("channel", "message").agg(F.min("level").alias("nearest"))
    at = lambda lines: line_keys(lines, F.col("nearest"))
    return messages.join(nearest, ["channel", "message"]).select(
        "channel",
        "message",
        "number",
        at(F.filter("lines", lambda line: line["level"] == F.col("nearest"))).alias("own"),
        at(F.filter("lines", lambda line: line["level"] >= F.col("nearest"))).alias("wanted"),
    )


def best_sources(pairs: DataFrame, wanted: DataFrame, held: DataFrame) -> DataFrame:
    """Return ``channel, message, best``: the source with most of the wanted lines, then the latest."""
    sources = held.select("channel", F.col("message").alias("source"), F.col("number").alias("at"), "keys", "written")
    shared = F.size(F.array_intersect("wanted", "keys"))
    return (
        pairs.join(wanted, ["channel", "message"])
        .join(sources, ["channel", "source"])
        .where(F.arrays_overlap("own", "written"))
        .groupBy("channel", "message")
        .agg(F.max(F.struct(shared.alias("n"), "at", "source")).alias("best"))
    )


def link_quotes(messages: DataFrame) -> DataFrame:
    """Return ``channel, message, source, reply_to``: the message that each one replies to.

    ``messages`` has ``channel, message, number, lines``. The latest holders of each wanted line are
    compared first. One that has all lines, and is no older than the latest holder of any
    line, can't be beaten. For the other messages a better source has at least as many
    lines as the best so far, so it has one of the rarest lines, and only their holders are
    compared.
    """
    written = F.filter("lines", lambda line: line["level"] == 0)
    held = messages.select("channel", "message", "number", line_keys("lines").alias("keys"), line_keys(written).alias("written"))
    wanted = wanted_lines(messages).checkpoint()
    holders = held.select("channel", F.explode("keys").alias("key"), "number", "message")
    asked = wanted.select("channel", F.explode("wanted").alias("key"), "number", "message")
    # Of equal numbers the asking rows come first, so they see earlier holders only.
    before = Window.partitionBy("channel", "key").orderBy("number", "holds").rowsBetween(Window.unboundedPreceding, 0)
    holder = F.when(F.col("holds"), F.struct("number", "message"))
    latest = (
        asked.withColumn("holds", F.lit(False))
        .union(holders.withColumn("holds", F.lit(True)))
        .select("*", F.max(holder).over(before).alias("latest"), F.count(holder).over(before).alias("n"))
        .where("NOT holds AND latest IS NOT NULL")
        .groupBy("channel", "message")
        .agg(
            F.sort_array(F.collect_list(F.struct("n", "key"))).alias("rarest"),
            F.min("latest.number").alias("bound"),
            F.collect_set("latest.message").alias("sources"),
        )
        .checkpoint()
    )
    pairs = latest.select("channel", "message", F.explode("sources").alias("source"))
    found = latest.join(best_sources(pairs, wanted, held), ["channel", "message"]).checkpoint()
    settled = (F.col("best.n") == F.size("rarest")) & (F.col("best.at") >= F.col("bound"))
    rare = F.slice("rarest", F.lit(1), F.size("rarest") - F.col("best.n") + 1)
    others = found.where(~settled).select("channel", "message", F.explode(rare["key"]).alias("key"))
    others = others.join(wanted.select("channel", "message", F.col("number").alias("asked")), ["channel", "message"])
    pairs = (
        others.join(holders.withColumnRenamed("message", "source"), ["channel", "key"])
        .where("number < asked")
        .select("channel", "message", "source")
        .distinct()
    )
    best = found.where(settled).select("channel", "message", "best").union(best_sources(pairs, wanted, held))
    return best.select("channel", "message", "best.source", F.col("best.at").alias("reply_to"))


def rebuild_conversations(
    messages: DataFrame, channel_col: str = "conv_id", number_col: str = "turn", text_col: str = "text"
) -> DataFrame:
    """Return each message without quotes, the one it replies to, and its place.

    ``path`` lists the numbers from the conversation's first message to this one. Ordering by
    it puts replies below the message they answer; ``depth`` counts the answers in between.
    ``message`` tells messages of a channel apart that share a number, and ``source`` is the
    ``message`` replied to.
    """
    storage_root(messages.sparkSession)
    # Hashes pass over nulls, so which columns are null is hashed too.
    key = F.xxhash64(*messages.columns, *(F.col(c).isNull() for c in messages.columns))
    known = (
        messages.dropDuplicates()
        .select(
            F.col(channel_col).alias("channel"), key.alias("message"), F.col(number_col).alias("number"), F.col(text_col).alias("text")
        )
        .where("channel IS NOT NULL")
        .withColumn("lines", passages(F.col("text")))
        .checkpoint()
    )
    parents = link_quotes(known.where("number IS NOT NULL").drop("text"))
    placed = known.join(parents, ["channel", "message"], "left").select(
        "channel", "message", "number", "source", "reply_to", own_text(F.col("text")).alias("text")
    ).checkpoint()
    paths = placed.select("channel", "message", F.col("source").alias("up"), F.array("number").alias("path")).checkpoint()
    # Each pass doubles the length of the paths that are still open; the others rest.
    while not paths.where("up IS NOT NULL").isEmpty():
        above = paths.select("channel", F.col("message").alias("up"), F.col("up").alias("next"), F.col("path").alias("before"))
        longer = paths.where("up IS NOT NULL").join(above, ["channel", "up"]).select(
            "channel", "message", F.col("next").alias("up"), F.concat("before", "path").alias("path")
        )
        paths = paths.where("up IS NULL").union(longer).checkpoint()
    return placed.join(paths.drop("up"), ["channel", "message"]).select(
        F.col("channel").alias(channel_col),
        F.col("number").alias(number_col),
        "reply_to",
        (F.size("path") - 1).alias("depth"),
        "path",
        F.col("text").alias(text_col),
        "message",
        "source",
    )

"""Readers for scores from an external matrix learner, which identifies users and items by index.

Each batch has its own index files: ``users_index.tsv`` (index, uid) and ``items_index.tsv`` (index,
iid, types). Scores are in ``predicted.tsv`` (user index, ``[item index:score,...]``) or ``similar.tsv``
(two item indexes, score).
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.parsing import parse_as, split_list
from tastemill.operators.pairs import symmetrize
from tastemill.operators.ranking import top_n_by_score, top_n
from tastemill.operators.skew import join_summary
from tastemill.sources.scratch import materialize
from tastemill.sources.textfiles import (
    ValidationResult,
    get_rejected_lines,
    first_reject_reason,
    split_fields,
)

# Matches a finite score in the format that learners write.
_SCORE_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?(?:E-?[0-9]{1,2})?"

_INDEX_FIELD_COUNTS = {"users_index.tsv": 2, "items_index.tsv": 3}


def _parse_index_lines(lines: DataFrame, file_name: str) -> ValidationResult:
    is_malformed = f"size(fields) != {_INDEX_FIELD_COUNTS[file_name]} OR array_contains(slice(fields, 1, 2), '')"
    checked_df = split_fields(lines, file_name).withColumn(
        "reason", first_reject_reason({"malformed line": is_malformed})
    )
    entity_expr = (
        f"struct(fields[1] AS id, {split_list('get(fields, 2)')} AS itypes) AS entity"
    )
    entries = checked_df.filter("reason IS NULL").selectExpr(
        "batch_id", "fields[0] AS index", entity_expr, "line_id"
    )
    return ValidationResult(entries, get_rejected_lines(checked_df))


def read_index(lines: DataFrame, file_name: str) -> ValidationResult:
    """Read an index file as ``batch_id``, ``index`` and ``entity`` (id, itypes), keeping the first of any duplicates."""
    entries, rejects = _parse_index_lines(lines, file_name)
    return ValidationResult(
        top_n(entries, ["index", "batch_id"], ["line_id"], 1).drop("line_id", "rank"),
        rejects,
    )


def _look_up(
    df: DataFrame, index_df: DataFrame, key_expr: str, output_column: str
) -> DataFrame:
    keyed_df = df.withColumn("index", F.expr(key_expr))
    lookup_df = index_df.withColumnRenamed("entity", output_column)
    return join_summary(keyed_df, lookup_df, ["batch_id", "index"], "left").drop(
        "index"
    )


def _with_score(df: DataFrame, score_expr: str) -> DataFrame:
    return df.withColumn(
        "score", F.expr(parse_as(score_expr, _SCORE_PATTERN, "double"))
    )


def _max_score_per_key(scores: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the highest score."""
    return top_n(scores, keys, [F.desc("score"), "itypes"], 1).drop("rank")


def read_predictions(lines: DataFrame, n: int | None) -> ValidationResult:
    """Return the ranked top ``n`` items of each prediction line, with indexes resolved to ids.

    If ``n`` is None, return all items unranked. Each invalid entry in a line is rejected individually.
    """
    user_index = read_index(lines, "users_index.tsv")
    item_index = read_index(lines, "items_index.tsv")
    line_reject_conditions = {
        "malformed line": "size(fields) != 2 OR get(fields, 1) NOT LIKE '[%]'",
        "unknown user index": "asker IS NULL",
    }
    predictions = _look_up(
        split_fields(lines, "predicted.tsv"), user_index.rows, "fields[0]", "asker"
    )
    predictions = predictions.withColumn(
        "reason", first_reject_reason(line_reject_conditions)
    )

    entries_expr = split_list(
        "substring(get(fields, 1), 2, length(get(fields, 1)) - 2)"
    )
    entries = predictions.filter("reason IS NULL").withColumn(
        "line", F.expr(f"explode({entries_expr})")
    )
    entries = _look_up(
        entries, item_index.rows, r"regexp_extract(line, r'(?s)\A(.*):', 1)", "item"
    )
    entry_reject_conditions = {
        "unknown item index": "item IS NULL",
        "bad score": "score IS NULL",
    }
    entries = _with_score(entries, "substring_index(line, ':', -1)").withColumn(
        "reason", first_reject_reason(entry_reject_conditions)
    )

    valid_df = entries.filter("reason IS NULL").selectExpr(
        "line_id",
        "batch_id",
        "appid",
        "asker.id AS uid",
        "item.id AS iid",
        "score",
        "item.itypes",
    )
    rejects = (
        user_index.rejects.union(item_index.rejects)
        .union(get_rejected_lines(predictions))
        .union(get_rejected_lines(entries))
    )
    deduplicated_df = _max_score_per_key(valid_df, ["line_id", "iid"])
    return ValidationResult(
        (
            deduplicated_df
            if n is None
            else top_n_by_score(deduplicated_df, ["line_id"], n)
        ),
        rejects,
    )


def read_similarities(lines: DataFrame, n: int) -> ValidationResult:
    """Return each item's ``n`` most similar items per batch. Pairs are listed once and apply in both directions."""
    item_index = read_index(lines, "items_index.tsv")
    pairs = _with_score(split_fields(lines, "similar.tsv"), "get(fields, 2)")
    for position, side in enumerate("ab"):
        pairs = _look_up(pairs, item_index.rows, f"get(fields, {position})", side)
    reject_conditions = {
        "malformed line": "size(fields) != 3",
        "unknown item index": "a IS NULL OR b IS NULL",
        "same item twice": "a.id = b.id",
        "bad score": "score IS NULL",
    }
    checked_df = pairs.withColumn("reason", first_reject_reason(reject_conditions))
    directed_pairs = symmetrize(
        checked_df.filter("reason IS NULL").select("batch_id", "a", "b", "score")
    )
    valid_df = directed_pairs.selectExpr(
        "batch_id", "a.id AS iid", "b.id AS simiid", "score", "b.itypes"
    )
    ranked_df = top_n_by_score(
        _max_score_per_key(valid_df, ["iid", "batch_id", "simiid"]),
        ["iid", "batch_id"],
        n,
        "simiid",
    )
    return ValidationResult(
        ranked_df, item_index.rejects.union(get_rejected_lines(checked_df))
    )


def read_latest_models(lines: DataFrame, n: int) -> ValidationResult:
    """Return each subject's latest scores per engine ``kind``, as ``appid, kind, subject, iid, score, itypes``.

    A similarity batch is assigned to the lowest ``appid`` among its lines. An item's types come from its first line
    in the batch's index file.
    """
    predictions = read_predictions(lines, None)
    similarities = read_similarities(lines, n)

    def get_latest_scores(df: DataFrame, version_column: str) -> DataFrame:
        df, keys = materialize(df), ["appid", "subject"]
        latest_versions = df.groupBy(keys).agg(
            F.max(version_column).alias(version_column)
        )
        return join_summary(df, latest_versions, [*keys, version_column]).select(
            *keys, "batch_id", "iid", "score"
        )

    batch_apps = lines.groupBy("batch_id").agg(F.min("appid").alias("appid"))
    item_scores = join_summary(
        similarities.rows, batch_apps, ["batch_id"]
    ).withColumnRenamed("iid", "subject")
    user_scores = get_latest_scores(
        predictions.rows.withColumnRenamed("uid", "subject"), "line_id"
    )
    scores_by_kind = {
        "itemrank": user_scores,
        "itemrec": top_n_by_score(user_scores, ["subject", "appid"], n).drop("rank"),
        "itemsim": get_latest_scores(
            item_scores.withColumnRenamed("simiid", "iid"), "batch_id"
        ),
    }
    scores = reduce(
        DataFrame.union,
        (df.withColumn("kind", F.lit(kind)) for kind, df in scores_by_kind.items()),
    )
    index_entries = _parse_index_lines(lines, "items_index.tsv").rows.selectExpr(
        "*", "entity.id AS iid", "entity.itypes"
    )
    item_types = top_n(index_entries, ["iid", "batch_id"], ["line_id"], 1).select(
        "batch_id", "iid", "itypes"
    )
    rejects = predictions.rejects.union(
        similarities.rejects.filter("file_name = 'similar.tsv'")
    )
    return ValidationResult(
        join_summary(scores, item_types, ["batch_id", "iid"]).drop("batch_id"), rejects
    )


def format_index_files(
    users: DataFrame, items: DataFrame, keys: list[str]
) -> DataFrame:
    """Format users and items that have an ``idx`` as index file rows: ``keys``, ``file_name`` and ``line``."""
    user_lines = users.selectExpr(
        *keys, "'users_index.tsv' AS file_name", r"concat_ws('\t', idx, uid) AS line"
    )
    item_line_expr = r"concat_ws('\t', idx, iid, array_join(itypes, ','))"
    return user_lines.union(
        items.selectExpr(*keys, "'items_index.tsv'", item_line_expr)
    )

"""Group free-text error messages into templates to detect new failure modes.

Values with a recognizable pattern are masked first. Other variable tokens, such as host or user
names, are then inferred: a token is variable if many messages differ only at its position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, expr, regexp_replace, trim

from sluiceway.functions import jsons
from sluiceway.operators.audit import with_log_fields
from sluiceway.operators.keyed import lookup
from sluiceway.operators.reuse import evaluate_once, materialize

# Tokens with fewer variants than this, such as error codes, get a separate template per variant.
MIN_VARIANTS = 12

# A template is new if it first appeared within this interval before the latest error.
NEW_TEMPLATE_INTERVAL = "INTERVAL 7 DAYS"

# Audit record fields that contain free-text error messages.
_ERROR_FIELDS = ("error", "dynamodb_error", "error_sending_to_dlq")

# (regex, placeholder) pairs, applied in order.
_MASKS = (
    (r"""(?<!\w)(?:'[^']*+'|"[^"]*+")""", "<text>"),
    (r"(?<!\S)/\S*+", "<path>"),
    (r"(?<![\w.-])-?[0-9]++(?:\.[0-9]++)?(?![\w-])", "<number>"),
    (r"(?<![\w-])(?=[\w-]*[0-9])[\w-]{6,}+", "<id>"),
    (r"\b[A-Z]++(?:_[A-Z0-9]++)++\b", "<name>"),
    (r"\s++", " "),
)


def mine_templates(log_lines: DataFrame) -> DataFrame:
    """Return one row per log field (``source``) and error template.

    Each row has the template's count and share, the number of affected clients, the first and last
    seen times, the latest message as an example, and an ``is_new`` flag.
    """
    errors = materialize(_extract_masked_errors(log_lines))
    templates = materialize(
        lookup(
            errors,
            _mask_variable_tokens(errors.select("masked").distinct()),
            ["masked"],
        )
        .groupBy("source", coalesce("general", "masked").alias("template"))
        .agg(
            expr("sum(occurrences) AS occurrences"),
            expr("count(DISTINCT nullif(client_id, '')) AS client_count"),
            expr("min(first_seen) AS first_seen"),
            expr("max(last).logged_at AS last_seen"),
            expr("max(last).text AS example"),
        )
    )
    global_stats = templates.agg(
        expr("struct(sum(occurrences) AS total, max(last_seen) AS latest)")
    )
    return templates.withColumn("overall", global_stats.scalar()).selectExpr(
        *templates.columns,
        "occurrences / overall.total AS share",
        f"first_seen > overall.latest - {NEW_TEMPLATE_INTERVAL} AS is_new",
    )


def _extract_masked_errors(log_lines: DataFrame) -> DataFrame:
    map_args = ", ".join(
        f"'{name}', {jsons.string(f'members.{name}')}" for name in _ERROR_FIELDS
    )
    masked = col("text")
    for pattern, placeholder in _MASKS:
        masked = regexp_replace(masked, pattern, placeholder)
    return (
        with_log_fields(log_lines, ["client_id", *_ERROR_FIELDS])
        .selectExpr(
            "entry_id",
            "logged_at",
            f"{jsons.string('members.client_id')} AS client_id",
            f"explode(map({map_args})) AS (source, text)",
        )
        .where("text IS NOT NULL")
        .distinct()
        .groupBy("source", trim(masked).alias("masked"), "client_id")
        .agg(
            expr("count(*) AS occurrences"),
            expr("min(logged_at) AS first_seen"),
            expr("max(struct(logged_at, entry_id, text)) AS last"),
        )
    )


def _mask_variable_tokens(messages: DataFrame) -> DataFrame:
    """Mask variable tokens in distinct ``masked`` messages, omitting messages that have none.

    A token's context is the message hash with the token's own hash XORed out, so messages that
    differ in one token share a grouping key and no pairwise comparison is needed.
    """
    token_hashes = (
        "transform(split(masked, ' '), (word, place) -> xxhash64(place, word))"
    )
    context_hashes = f"transform({token_hashes}, one -> whole ^ one)"
    tokens = evaluate_once(
        messages,
        text_id="xxhash64(masked)",
        whole=f"aggregate({token_hashes}, 0L, (so_far, one) -> so_far ^ one)",
    ).selectExpr("text_id", f"posexplode({context_hashes}) AS (place, context)")
    frequent_contexts = (
        tokens.groupBy("place", "context").count().where(col("count") >= MIN_VARIANTS)
    )
    variable_positions = (
        lookup(tokens, frequent_contexts, ["place", "context"], "left_semi")
        .groupBy("text_id")
        .agg(collect_set("place").alias("places"))
    )
    mask_lambda = "(word, place) -> if(array_contains(places, place), '<word>', word)"
    return messages.join(
        variable_positions, expr("xxhash64(masked) = text_id")
    ).selectExpr(
        "masked",
        f"array_join(transform(split(masked, ' '), {mask_lambda}), ' ') AS general",
    )

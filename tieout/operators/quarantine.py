"""Track the resolution status of rows rejected during loading."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.plans.groups import Groups, min_of
from tieout.plans.joins import lookup_join
from tieout.plans.staging import materialize, measure
from tieout.rules import BANK, EXCHANGE
from tieout.schemas import FILL_FIELDS, MESSAGE_FIELDS

UNIDENTIFIED = "UNIDENTIFIED"
RESENT = "RESENT"
KNOWN = "KNOWN"
OUTSTANDING = "OUTSTANDING"

_KEY = ("side", "source_id", "fill_sequence")
_FILL_KEY = (f"'{BANK}' AS side", "trade_number AS source_id", "fill_sequence")
_MESSAGE_KEY = (
    f"'{EXCHANGE}' AS side",
    "unique_id AS source_id",
    "INT(NULL) AS fill_sequence",
)
_HAS_COMPLETE_KEY = (
    f"source_id IS NOT NULL AND (side = '{EXCHANGE}' OR fill_sequence IS NOT NULL)"
)


def follow_up(
    ledger: DataFrame, transactions: DataFrame, fills: DataFrame, messages: DataFrame
) -> DataFrame:
    """Return each distinct rejected row of the validated ``fills`` and ``messages`` with the first applicable ``outcome``.

    - ``UNIDENTIFIED``: part of its key is missing or malformed.
    - ``RESENT``: a valid row with the same key arrived later. ``resent_no`` and ``resent_at`` identify the first one.
    - ``KNOWN``: the key is already stored or arrived earlier in a valid row, so at worst a correction was lost.
    - ``OUTSTANDING``: the trade is missing from its side until it is resent.
    """

    def normalize_feed(
        validated_df: DataFrame,
        key_exprs: tuple[str, ...],
        row_no_col: str,
        fields: tuple[str, ...],
    ) -> DataFrame:
        map_args = ", ".join(f"'{field}', sent.{field}" for field in fields)
        raw_fields_sql = (
            f"IF(reasons IS NULL, NULL, to_json(map({map_args}))) AS raw_fields"
        )
        return validated_df.selectExpr(
            *key_exprs,
            f"{row_no_col} AS row_no",
            "received_at",
            raw_fields_sql,
            "reasons",
        )

    bank_df = normalize_feed(fills, _FILL_KEY, "arrival_no", FILL_FIELDS)
    incoming_df = materialize(
        bank_df.union(
            normalize_feed(messages, _MESSAGE_KEY, "message_no", MESSAGE_FIELDS)
        )
    )
    rejected_keys = measure(
        incoming_df.filter(f"reasons IS NOT NULL AND {_HAS_COMPLETE_KEY}")
        .select(*_KEY)
        .distinct()
    )

    # Restrict the remaining steps to rows that share a key with a rejected row.
    related_df = materialize(
        lookup_join(incoming_df, rejected_keys, _KEY, "left_semi").distinct()
    )
    existing_keys_df = ledger.selectExpr(*_FILL_KEY).union(
        transactions.selectExpr(*_MESSAGE_KEY)
    )
    known_keys_df = lookup_join(
        existing_keys_df, rejected_keys, _KEY, "left_semi"
    ).union(related_df.filter("reasons IS NULL").select(*_KEY))
    valid_arrival = F.when(F.isnull("reasons"), F.struct("row_no", "received_at"))
    with_resend_df = Groups.of(related_df, _KEY).with_preceding(
        related_df, [F.desc("row_no")], resend=min_of(valid_arrival)
    )
    identified_df = lookup_join(
        with_resend_df,
        known_keys_df.distinct().withColumn("is_known", F.lit(True)),
        _KEY,
        "left",
    )

    return (
        identified_df.unionByName(
            incoming_df.filter(f"NOT ({_HAS_COMPLETE_KEY})").distinct(),
            allowMissingColumns=True,
        )
        .filter("reasons IS NOT NULL")
        .selectExpr(
            *("side", "row_no", "received_at", "source_id", "fill_sequence"),
            f"""CASE WHEN NOT ({_HAS_COMPLETE_KEY}) THEN '{UNIDENTIFIED}' WHEN resend IS NOT NULL THEN '{RESENT}'
                WHEN is_known THEN '{KNOWN}' ELSE '{OUTSTANDING}' END AS outcome""",
            *(
                "resend.row_no AS resent_no",
                "resend.received_at AS resent_at",
                "raw_fields",
                "reasons",
            ),
        )
    )

"""Recover records from truncated messages, which the streaming job drops entirely."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnotnull, zeroifnull

from repotally.functions.cut_payloads import recover_complete_elements
from repotally.functions.payloads import record_count
from repotally.operators.joins import with_match_flag, prefilter
from repotally.operators.records import parse_messages
from repotally.sources.messages import MessageChannel
from repotally.workspace import materialise_with_metrics

logger = logging.getLogger(__name__)


def recover_truncated_messages(
    messages: DataFrame, destination: MessageChannel, order_col: str = "msg_seq"
) -> DataFrame:
    """Republish the complete elements of each truncated message, sequenced by ``order_col``.

    Returns the recovered records with the original message's ``msg_seq``. ``only_in_cut`` is true
    if the record's id does not appear in any parseable message.
    """
    repaired = explode(array(recover_complete_elements(col("msg_value")))).alias(
        "msg_value"
    )
    num_records = record_count(col("msg_value"))
    recovered, metrics = materialise_with_metrics(
        messages.select("msg_seq", col(order_col).alias("cut_from"), repaired).filter(
            num_records > 0
        ),
        records=zeroifnull(F.sum(num_records)),
    )
    records = parse_messages(recovered.drop("cut_from"))
    intact_records = parse_messages(messages.select("msg_value"), ["id"])
    flagged = with_match_flag(
        records,
        prefilter(intact_records, records, ["id"], metrics["records"]),
        ["id"],
        "elsewhere",
    )
    destination.send(
        recovered.selectExpr("cut_from", "msg_value AS payload"), "cut_from"
    )
    logger.info(
        "published %d records of %d cut messages", metrics["records"], metrics["rows"]
    )
    only_in_truncated = isnotnull("id") & ~col("elsewhere")
    return flagged.select(*records.columns, only_in_truncated.alias("only_in_cut"))

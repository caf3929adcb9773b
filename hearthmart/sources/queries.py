"""Named queries over the raw input in a data directory.

Invalid input is stored under `state_dir`, or in a scratch directory if none is given.
"""

from pyspark.sql import DataFrame, SparkSession

from hearthmart.session import repartition_for_parsing
from hearthmart.sources import envelopes
from hearthmart.sources.repair import repair_messages
from hearthmart.sources.scratch import make_scratch_folder
from hearthmart.sources.tables import (
    LISTING_CSV_LINES,
    SERIES_RESPONSES,
    TOPIC_MESSAGES,
)
from hearthmart.sources.topic import FolderTopic


def repair_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recoverable messages that the drain job rejects, repaired and ready to republish."""
    messages = FolderTopic(spark, TOPIC_MESSAGES.path(data_dir)).read()
    repaired = repair_messages(
        envelopes.rejected_messages(envelopes.route_messages(messages))
    )
    return repaired.selectExpr(
        "msg_offset", "part_no", "rejected_as", "dataset", "string(value) AS message"
    )

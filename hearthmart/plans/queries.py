"""Multi-step jobs exposed as named queries over a data directory.

Each writes to `state_dir`, or to a scratch directory if none is given, and returns the stored result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmart.functions.casts import to_number
from hearthmart.marts import gold
from hearthmart.marts.inputs import Bronze, read_totals
from hearthmart.sources.envelopes import LISTINGS, decode_messages
from hearthmart.sources.lake import Lake, next_run_id
from hearthmart.sources.scratch import materialize, make_scratch_folder
from hearthmart.sources.tables import (
    LISTING_CSV_LINES,
    SERIES_RESPONSES,
    TOPIC_MESSAGES,
)
from hearthmart.sources.topic import FolderTopic
from hearthmart.sources.warehouse import Warehouse

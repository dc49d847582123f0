"""Prepare matches for linear models that score each team as a sum of weights."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.operators.roster import Roster


def filter_valid_matches(matches: DataFrame, roster: Roster) -> DataFrame:
    """Return matches with a known outcome, two teams of five and ten distinct heroes from the roster."""
    return matches.filter(F.col("radiant_win").isNotNull() & roster.fields_ten())

"""Reliability of the pair statistics: coverage, significance tests, shrinkage, sampling error and backtesting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.rates import percentage, to_thousandths, wins_and_total
from matchlake.functions.statistics import two_proportion_z, two_sided_p
from matchlake.functions.teams import hero_set
from matchlake.operators.lineups import explode_teams
from matchlake.operators.ordering import RankedColumn, with_prefix_sum, with_blocks
from matchlake.operators.partitioning import broadcast_if_small, repartition_small_scan
from matchlake.operators.roster import Roster
from matchlake.operators.synergy import FULL_SUPPORT_THRESHOLD, synergy_by_id
from matchlake.operators.tallies import (
    symmetrize_pairs,
    explode_encounters,
    filter_known_heroes,
    explode_pairs,
    pair_tally,
    solo_value,
    count_wins,
)
from matchlake.scratch import materialize, stage
from matchlake.sources.tables import read_matches_and_heroes

EDGE_BAND = 10
# Variance of a single match outcome at a 50% win probability, in squared percentage points.
MATCH_VARIANCE = 2500


def hero_pairs(heroes: DataFrame, with_solo: bool = False) -> DataFrame:
    """Return all pairs of known hero ids with `id1` < `id2`, plus self-pairs if `with_solo` is set."""
    pairs = heroes.select(
        F.col("id").alias("id1"),
        F.explode(Roster.listed(heroes).as_array()).alias("id2"),
    )
    return pairs.filter("id1 <= id2" if with_solo else "id1 < id2")


def hero_pair_coverage(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """Count each pair's matches as teammates, as opponents and with either hero, including unplayed pairs.

    `shortfall` is the number of additional matches as teammates needed to exceed the full support threshold.
    """
    encounter_counts = (
        explode_encounters(matches)
        .groupBy("id1", "id2")
        .agg(
            F.expr("sum(CAST(together AS BIGINT)) AS together"),
            F.expr("sum(CAST(opposed AS BIGINT)) AS opposed"),
            F.expr("count(*) AS with_both"),
        )
    )
    return (
        hero_pairs(heroes, with_solo=True)
        .join(encounter_counts, ["id1", "id2"], "left")
        .fillna(0, ["together", "opposed", "with_both"])
        .withColumn(
            "with_either",
            solo_value("with_both", "id1")
            + solo_value("with_both", "id2")
            - F.col("with_both"),
        )
        .filter("id1 < id2")
        .withColumn(
            "shortfall", F.expr(f"greatest({FULL_SUPPORT_THRESHOLD + 1} - together, 0)")
        )
        .drop("with_both")
    )


def with_significance(tests: DataFrame, alpha: float) -> DataFrame:
    """Add a `significant` flag using the Benjamini-Hochberg procedure on the two-sided p-values of `z_score`."""
    tests = materialize(tests.withColumn("p", two_sided_p("z_score")))
    num_tests = tests.count()
    # Tied p-values share their highest rank. A p-value above alpha can never be significant.
    p_value_counts = materialize(
        tests.filter(F.col("p") <= alpha).groupBy("p").agg(F.count("*").alias("tied"))
    )
    ranked = with_prefix_sum(
        with_blocks(p_value_counts, "p"), "p", F.col("tied"), "smaller"
    )
    cutoff = (
        ranked.filter(f"p * {num_tests} <= (smaller + tied) * {alpha}D")
        .agg(F.max("p"))
        .first()[0]
    )
    return tests.withColumn(
        "significant", F.lit(False) if cutoff is None else F.col("p") <= cutoff
    ).drop("p")


def partner_lift_significance(
    matches: DataFrame, heroes: DataFrame, alpha: float = 0.05, min_matches: int = 30
) -> DataFrame:
    """Test whether a hero's win rate differs with and without a partner, correcting for multiple comparisons."""
    agg_exprs = *wins_and_total(), count_wins("id2").alias("wins2")
    pair_counts = (
        explode_pairs(matches, with_solo=True).groupBy("id1", "id2").agg(*agg_exprs)
    )
    overall = {
        name: solo_value(name, "hero_id", solo="hero_id = partner_id")
        for name in ("total", "wins")
    }
    tests = (
        symmetrize_pairs(
            filter_known_heroes(pair_counts, heroes, "id1", "id2"),
            "partner_id",
            wins="wins2",
        )
        .withColumns(
            {
                "n_without": overall["total"] - F.col("total"),
                "wins_without": overall["wins"] - F.col("wins"),
            }
        )
        .selectExpr(
            "hero_id",
            "partner_id",
            "total AS n_with",
            "wins AS wins_with",
            "n_without",
            "wins_without",
        )
        .filter(
            f"hero_id != partner_id AND least(n_with, n_without) >= {max(min_matches, 1):d}"
        )
        .withColumn(
            "z_score",
            two_proportion_z("wins_with", "n_with", "wins_without", "n_without"),
        )
    )
    return with_significance(tests, alpha)


def shrunk_pair_synergy(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """Shrink each played pair's synergy towards 0 using empirical Bayes.

    The prior variance is estimated as the observed variance minus the sampling variance.
    `trust` is the weight given to the observed synergy, and `standard_error` is the posterior standard deviation.
    """
    pairs = materialize(
        synergy_by_id(matches, heroes, min_total=0).select(
            "id1", "id2", "total", "synergy"
        )
    )
    prior_var = pairs.selectExpr(
        f"greatest(sum(total * pow(synergy, 2) - {MATCH_VARIANCE}) / sum(total), 0)"
    ).first()[0]
    sampling_var = MATCH_VARIANCE / F.col("total")
    return pairs.withColumn(
        "trust", prior_var / (prior_var + sampling_var)
    ).withColumns(
        {
            "shrunk_synergy": F.expr("trust * synergy"),
            "standard_error": F.sqrt(F.col("trust") * sampling_var),
        }
    )


def sampled_pair_win_rates(
    matches: DataFrame,
    heroes: DataFrame,
    fraction: float = 0.1,
    min_matches: int = 10,
    seed: int = 1,
) -> DataFrame:
    """Estimate pair win rates from a match-level sample, with a margin of error of at least two standard errors.

    Sampling is based on a hash of `match_id`, so it does not depend on partitioning, row order or retries.
    """
    uniform_hash = F.xxhash64("match_id", F.lit(seed)) / 2.0**64 + 0.5
    pair_counts = pair_tally(matches.filter(uniform_hash < fraction)).filter(
        F.col("total") >= min_matches
    )
    return filter_known_heroes(pair_counts, heroes, "id1", "id2").select(
        "id1",
        "id2",
        F.col("total").alias("sample_total"),
        percentage("wins", "total").alias("win_pct"),
        F.expr("100 / sqrt(total) AS margin"),
    )


def synergy_backtest(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """Estimate synergy on the older half of the matches and count Radiant wins by synergy advantage in the newer half.

    A team's synergy is the sum over its pairs. Pairs with insufficient support contribute 0.
    """
    match_ids = RankedColumn(matches, "match_id")
    is_holdout = F.col("match_id") >= (
        match_ids.value_at(match_ids.count // 2 + 1) if match_ids.count else 0
    )
    train_synergy = synergy_by_id(matches.filter(~is_holdout), heroes)
    scores = broadcast_if_small(
        stage(
            train_synergy.select(
                "id1", "id2", to_thousandths("synergy").alias("points")
            )
        )
    )
    # Use explode_outer to retain matches that have no pairs.
    holdout_pairs = (
        explode_teams(matches.filter(is_holdout & F.col("radiant_win").isNotNull()))
        .withColumn("team", hero_set("team"))
        .withColumn("id1", F.explode_outer("team"))
        .withColumn("id2", F.explode_outer("team"))
    )
    return (
        holdout_pairs.join(scores, ["id1", "id2"], "left")
        .groupBy("match_id", "radiant_win")
        .agg(F.expr("coalesce(sum(IF(on_radiant, points, -points)), 0) AS edge"))
        .withColumn(
            "edge_band",
            (F.floor(F.col("edge") / (1000 * EDGE_BAND)) * EDGE_BAND).cast("int"),
        )
        .groupBy("edge_band")
        .agg(
            F.count("*").alias("matches"),
            F.count_if("radiant_win").alias("radiant_wins"),
        )
    )


def run_hero_pair_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report match counts for every possible pair and its shortfall against the synergy support threshold."""
    matches, heroes = read_matches_and_heroes(spark, data_dir)
    return hero_pair_coverage(repartition_small_scan(matches, "match_id"), heroes)


def run_partner_lift_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which partners make a statistically significant difference to a hero's win rate."""
    return partner_lift_significance(*read_matches_and_heroes(spark, data_dir))


def run_shrunk_pair_synergy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report synergy for every played pair, shrinking small-sample estimates instead of applying a threshold."""
    return shrunk_pair_synergy(*read_matches_and_heroes(spark, data_dir))


def run_sampled_pair_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pair win rates from a 10% sample of the matches, with a margin of error."""
    return sampled_pair_win_rates(*read_matches_and_heroes(spark, data_dir))


def run_synergy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest whether synergy estimated on older matches predicts the outcomes of newer ones."""
    return synergy_backtest(*read_matches_and_heroes(spark, data_dir))

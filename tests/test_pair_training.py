"""Test training scalability: more matches must not require more passes to fit pair effects or hero strengths."""

from unittest import mock

from matchlake.learning import outcomes
from matchlake.plans.models.ratings import adjusted_pair_effects, hero_strength_ratings
from tests.league import HEROES, generate_league_matches
from tests.support import create_df


def test_pair_effects_converge_in_few_passes_on_large_input(spark):
    base_df = create_df(
        spark, "public_matches", generate_league_matches(range(4000))
    ).coalesce(1)
    matches = base_df.selectExpr("*", "explode(sequence(1, 25)) AS copy")
    with mock.patch.object(
        outcomes, "_summed", wraps=outcomes._summed
    ) as aggregation_spy:
        assert adjusted_pair_effects(
            matches, create_df(spark, "heroes", HEROES)
        ).count()
    assert 0 < aggregation_spy.call_count < 80


def test_strength_training_data_uses_under_twenty_bytes_per_match(spark):
    matches = create_df(
        spark, "public_matches", generate_league_matches(range(500))
    ).coalesce(1)
    with mock.patch.object(
        outcomes, "_summed", wraps=outcomes._summed
    ) as aggregation_spy:
        assert hero_strength_ratings(
            matches, create_df(spark, "heroes", HEROES)
        ).count() == len(HEROES)
    assert (
        sum(
            len(part)
            for block in aggregation_spy.call_args.args[0].collect()
            for part in block
        )
        < 20 * 500
    )

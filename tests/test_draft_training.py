"""Test that draft win probabilities are computed without materializing feature vectors."""

from unittest import mock

from matchlake import scratch
from matchlake.plans.drafts.chances import draft_win_probability
from tests.league import CHAMPION, HEROES, generate_league_matches
from tests.support import create_df


def test_draft_is_scored_without_materializing_per_match_features(spark):
    drafts = create_df(
        spark, "drafts", [{"draft_id": 1, "ally_team": [CHAMPION], "enemy_team": []}]
    )
    tables = create_df(
        spark, "public_matches", generate_league_matches(range(1000))
    ).coalesce(1), create_df(spark, "heroes", HEROES)
    with mock.patch.object(
        scratch, "_new_folder", wraps=scratch._new_folder
    ) as new_folder_spy:
        assert draft_win_probability(drafts, *tables).first().win_chance > 0.55
    assert [call.args[1] for call in new_folder_spy.call_args_list] == ["stage"]

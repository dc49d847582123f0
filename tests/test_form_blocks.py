"""Test that block sizes in the team form report stay bounded as match history grows."""

from matchlake.operators.ordering import with_blocks
from matchlake.plans.reports import form
from tests.league import HEROES, generate_league_matches
from tests.support import create_df, ids, collect_sorted_tuples


def test_block_limit_bounds_block_size_without_changing_results(spark, monkeypatch):
    tables = (
        create_df(spark, "public_matches", generate_league_matches(range(2000))),
        create_df(spark, "heroes", HEROES),
    )
    blocked_dfs = []
    expected = collect_sorted_tuples(form.team_form_before_match(*tables))

    def with_blocks_spy(*args, **kwargs):
        blocked_dfs.append(with_blocks(*args, **kwargs))
        return blocked_dfs[-1]

    monkeypatch.setattr(form, "with_blocks", with_blocks_spy)
    monkeypatch.setattr(form, "BLOCK_MATCHES", 100)
    assert collect_sorted_tuples(form.team_form_before_match(*tables)) == expected
    assert max(ids(blocked_dfs[0].groupBy("block").count(), "count")) < 250

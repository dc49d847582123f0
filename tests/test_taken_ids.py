"""Backfills below the cursor check for key conflicts without aggregating the whole batch."""

from unittest import mock

import pytest

from matchlake.store import match_store
from matchlake.store.match_store import KeyViolationError, MatchStore
from tests.support import create_df, ids, match, write_tables


def test_key_violations_are_computed_only_when_id_already_exists(spark, tmp_path):
    def create_batch_df(*match_ids: int):
        return create_df(spark, "public_matches", list(map(match, match_ids)))

    store = MatchStore.ensure(
        spark, seed_dir=write_tables(tmp_path, public_matches=[match(5), match(90)])
    )
    assert (
        ids(store.unstored(create_batch_df(4, 5, 6))) == [4, 6]
        and ids(store.unstored(create_batch_df())) == []
    )
    with mock.patch.object(
        match_store, "key_violations", wraps=match_store.key_violations
    ) as key_violations_spy:
        assert (
            store.append_matches(create_batch_df(4, 6)).rows_loaded == 2
            and not key_violations_spy.called
        )
        with pytest.raises(KeyViolationError, match="already_stored"):
            store.append_matches(create_batch_df(3, 6))

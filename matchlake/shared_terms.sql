-- Relations that the jobs' SQL statements share.
WITH
-- A listed hero in a match.
plays AS (
    SELECT m.*, h.id AS hero_id, h.localized_name,
           list_contains(m.radiant_team, h.id) IS TRUE AS on_radiant,
           list_contains(m.dire_team, h.id) IS TRUE AS on_dire,
           (on_radiant AND m.radiant_win IS TRUE) OR (on_dire AND m.radiant_win IS FALSE) AS won,
           CASE WHEN m.start_time > 0 THEN DATE '1970-01-01' + m.start_time // 86400 END AS match_day
    FROM public_matches m
    JOIN heroes h ON list_contains(list_concat(m.radiant_team, m.dire_team), h.id)
),
hero_rates AS (
    SELECT hero_id, count(*) FILTER (won) AS wins, count(*) AS total,
           round(wins * 100e0 / total * 100e0) / 100 AS rate
    FROM plays GROUP BY hero_id
),
-- Two different listed heroes in one match, in both orders. `won` is the first one's result.
meetings AS (
    SELECT a.match_id, a.hero_id AS id1, b.hero_id AS id2, a.won,
           a.on_radiant AND b.on_radiant AS both_radiant,
           a.on_dire AND b.on_dire AS both_dire,
           both_radiant OR both_dire AS teammates,
           (a.on_radiant AND b.on_dire) OR (a.on_dire AND b.on_radiant) AS opponents
    FROM plays a JOIN plays b ON a.match_id = b.match_id AND a.hero_id <> b.hero_id
),
pair_plays AS (
    SELECT * FROM meetings WHERE teammates AND id1 < id2
),
-- The synergy report by id, for each scope in which some job computes it.
scopes AS (
    SELECT match_id, unnest(list_filter([
        'all',
        if(lobby_type = 7 AND game_mode = 22 AND match_id > 0, 'synced', NULL),
        if(lobby_type = 7 AND game_mode = 22 AND avg_rank_tier >= 50 AND avg_rank_tier < 90, 'high rank', NULL),
        if(row_number() OVER (ORDER BY match_id DESC) <= ceil(count(*) OVER () / 4), 'newest quarter', NULL),
        if(row_number() OVER (ORDER BY match_id) <= count(*) OVER () // 2, 'older half', 'newer half')
    ], lambda name: name IS NOT NULL)) AS scope
    FROM public_matches
),
scoped_synergy AS (
    WITH solo AS (
        SELECT scope, hero_id, round(count(*) FILTER (won) * 100e0 / count(*) * 100e0) / 100 AS rate
        FROM plays JOIN scopes USING (match_id) GROUP BY ALL
    ), duo AS (
        SELECT scope, id1, id2, count(*) AS total, round(count(*) FILTER (won) * 100e0 / count(*) * 100e0) / 100 AS rate
        FROM pair_plays JOIN scopes USING (match_id) GROUP BY ALL
    )
    SELECT duo.scope, id1, id2, duo.rate AS pair_win_rate, a.rate AS hero1_win_rate, b.rate AS hero2_win_rate,
           (a.rate + b.rate) / 2 AS expected_win_rate, duo.rate - expected_win_rate AS synergy, total
    FROM duo
    JOIN solo a ON a.scope = duo.scope AND a.hero_id = id1
    JOIN solo b ON b.scope = duo.scope AND b.hero_id = id2
    WHERE total > least(10000, (SELECT count(*) FROM scopes WHERE scope = duo.scope) / 500)
),
-- A side of a match. `ids` and `lineup` are null unless it has exactly five different ids.
sides AS (
    SELECT *, if(len(team) = 5 AND list_unique(team) = 5, list_sort(team), NULL) AS ids,
           if(ids IS NULL, NULL, array_to_string(ids, ',')) AS lineup
    FROM (SELECT match_id, start_time, 'radiant' AS side, radiant_team AS team, radiant_win IS TRUE AS won FROM public_matches
          UNION ALL
          SELECT match_id, start_time, 'dire', dire_team, radiant_win IS FALSE FROM public_matches)
),
lineups AS (
    SELECT lineup, ids, count(*) AS teams, count(*) FILTER (won) AS wins FROM sides WHERE ids IS NOT NULL GROUP BY ALL
),
-- Two lineups that share exactly four ids, in both orders.
neighbouring AS (
    WITH fours AS (
        SELECT *, list_filter(ids, lambda id: id <> dropped) AS four FROM (SELECT *, unnest(ids) AS dropped FROM lineups)
    )
    SELECT a.lineup, b.lineup AS neighbour, b.teams, b.wins FROM fours a JOIN fours b ON a.four = b.four AND a.lineup <> b.lineup
),
-- The feed without repeated rows or null ids. `fields` holds the nine values of a match for comparing.
deliveries AS (
    SELECT DISTINCT *, (lobby_type = 7 AND game_mode = 22) IS TRUE AS eligible,
           [radiant_win::TEXT, start_time::TEXT, duration::TEXT, lobby_type::TEXT, game_mode::TEXT,
            if(avg_rank_tier = 0, 0, avg_rank_tier)::TEXT, num_rank_tier::TEXT, radiant_team::TEXT, dire_team::TEXT] AS fields
    FROM match_feed WHERE match_id IS NOT NULL
),
stored_fields AS (
    SELECT match_id,
           [radiant_win::TEXT, start_time::TEXT, duration::TEXT, lobby_type::TEXT, game_mode::TEXT,
            if(avg_rank_tier = 0, 0, avg_rank_tier)::TEXT, num_rank_tier::TEXT, radiant_team::TEXT, dire_team::TEXT] AS fields
    FROM public_matches
),
value_columns AS (
    SELECT ['radiant_win', 'start_time', 'duration', 'lobby_type', 'game_mode',
            'avg_rank_tier', 'num_rank_tier', 'radiant_team', 'dire_team'] AS names
),
last_deliveries AS (
    SELECT * FROM deliveries QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY match_id)
),
stored_cursor AS (
    SELECT coalesce(max(match_id), 0) FROM public_matches
),
-- The stored matches after the feed's corrections and new eligible matches are merged in.
merged_matches AS (
    SELECT * FROM public_matches ANTI JOIN last_deliveries USING (match_id)
    UNION ALL
    SELECT * EXCLUDE (delivery_id, poll_id, seen_at, eligible, fields) FROM last_deliveries
    WHERE eligible OR match_id IN (SELECT match_id FROM public_matches)
),
poll_candidates AS (
    SELECT * FROM deliveries QUALIFY eligible AND delivery_id = max(delivery_id) OVER (PARTITION BY poll_id, match_id)
),
poll_cursors AS (
    SELECT poll_id,
           greatest((FROM stored_cursor), (SELECT max(match_id) FROM poll_candidates c WHERE c.poll_id < p.poll_id)) AS cursor_before
    FROM (SELECT DISTINCT poll_id FROM match_feed) p
),
-- A saved response. `elements` is null unless it has status 200 and its `rows` is an array of objects.
responses AS (
    SELECT * EXCLUDE (doc), (json_type(doc) = 'OBJECT') IS TRUE AS is_object,
           CASE WHEN http_status = 200 AND json_type(doc, '$.rows') = 'ARRAY'
                     AND list_has_all(['OBJECT'], json_type(doc, '$.rows[*]'))
                THEN json_extract(doc, '$.rows[*]') END AS elements
    FROM (SELECT *, try_cast(body AS JSON) AS doc
          FROM (SELECT 'matches' AS subject, * FROM match_pages UNION ALL SELECT 'heroes', * FROM hero_pages))
),
response_rows AS (
    SELECT subject, page_id, fetched_at, generate_subscripts(elements, 1)::INTEGER AS row_no, unnest(elements) AS element
    FROM responses
),
-- A hero in a usable response.
hero_listings AS (
    SELECT page_id, fetched_at,
           if(regexp_full_match(element ->> 'id', '-?\d+(\.0+)?'), try_cast(element ->> 'id' AS BIGINT), NULL) AS id,
           element ->> 'name' AS name, element ->> 'localized_name' AS localized_name,
           element ->> 'primary_attr' AS primary_attr, element ->> 'attack_type' AS attack_type
    FROM response_rows WHERE subject = 'heroes'
    QUALIFY count(DISTINCT id) OVER (PARTITION BY page_id) = count(*) OVER (PARTITION BY page_id)
),
refreshed_heroes AS (
    SELECT * EXCLUDE (page_id, fetched_at) FROM hero_listings WHERE page_id = (SELECT max(page_id) FROM hero_listings)
    UNION ALL
    SELECT * FROM heroes WHERE NOT EXISTS (FROM hero_listings)
),
decoded_matches AS (
    WITH cells AS (
        SELECT page_id, row_no, position, name, json_type(element, '$.' || name) AS kind, element ->> name AS text,
               text IS NULL OR CASE
                   WHEN name = 'radiant_win' THEN kind = 'BOOLEAN'
                   WHEN name = 'avg_rank_tier' THEN regexp_full_match(text, '-?\d+(\.\d+)?([eE][-+]?\d+)?')
                   WHEN name LIKE '%team' THEN kind = 'ARRAY' AND to_json(try_cast(text AS INTEGER[]))::TEXT = text
                   WHEN NOT regexp_full_match(text, '-?\d+(\.0+)?') THEN false
                   WHEN name = 'match_id' THEN try_cast(text AS BIGINT) IS NOT NULL
                   ELSE try_cast(text AS INTEGER) IS NOT NULL
               END IS TRUE AS fits
        FROM response_rows, unnest(['match_id'] || (FROM value_columns)) WITH ORDINALITY AS declared(name, position)
        WHERE subject = 'matches'
    ), gathered AS (
        SELECT page_id, row_no, list(if(fits, text, NULL) ORDER BY position) AS v,
               coalesce(string_agg(name, ',' ORDER BY position) FILTER (NOT fits), '') AS bad_fields
        FROM cells GROUP BY ALL
    )
    SELECT page_id, row_no, v[1]::BIGINT AS match_id, v[2]::BOOLEAN AS radiant_win, v[3]::INTEGER AS start_time,
           v[4]::INTEGER AS duration, v[5]::INTEGER AS lobby_type, v[6]::INTEGER AS game_mode, v[7]::DOUBLE AS avg_rank_tier,
           v[8]::INTEGER AS num_rank_tier, v[9] AS radiant_team, v[10] AS dire_team, bad_fields
    FROM gathered
),
page_verdicts AS (
    SELECT page_id,
           CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error' WHEN NOT is_object THEN 'not_json'
                WHEN elements IS NULL THEN 'no_rows' WHEN len(elements) = 0 THEN 'empty' WHEN any_bad THEN 'bad_value'
                WHEN ids < len(elements) THEN 'null_key' WHEN distinct_ids < ids THEN 'repeated_key' ELSE 'ok' END AS verdict,
           len(elements)::INTEGER AS row_count, lowest, highest
    FROM responses
    LEFT JOIN (SELECT page_id, bool_or(bad_fields <> '') AS any_bad, count(match_id) AS ids,
                      count(DISTINCT match_id) AS distinct_ids, min(match_id) AS lowest, max(match_id) AS highest
               FROM decoded_matches GROUP BY ALL) USING (page_id)
    WHERE subject = 'matches'
),
-- An eligible match in a good page.
page_candidates AS (
    SELECT * EXCLUDE (page_id, row_no, bad_fields), page_id FROM decoded_matches
    WHERE lobby_type = 7 AND game_mode = 22 AND page_id IN (SELECT page_id FROM page_verdicts WHERE verdict = 'ok')
)

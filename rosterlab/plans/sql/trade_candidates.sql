-- Every swap of two players, with both line-ups chosen anew, that leaves both teams better off.
WITH valued AS (
    SELECT DISTINCT ON (league_id, roster_id, gsis_id)
           league_id, roster_id, gsis_id, position, starters, fantasy_ppg, overall_rank
    FROM rostered_players JOIN all_boards USING (league_id, gsis_id)
    ORDER BY overall_rank
),
teams AS (
    SELECT league_id, roster_id,
           list({'id': gsis_id, 'at': position, 'ppg': fantasy_ppg}) AS squad
    FROM valued
    GROUP BY ALL
),
swaps AS (
    SELECT own.league_id, own.roster_id, other.roster_id AS partner,
           own.gsis_id AS given, other.gsis_id AS taken, own.position,
           own.starters AS n_own, if(own.position = other.position, 0, other.starters) AS n_other,
           [p.ppg FOR p IN squad IF p.at = own.position] AS own_before,
           [p.ppg FOR p IN squad IF p.at = own.position AND p.id != own.gsis_id]
               || if(own.position = other.position, [other.fantasy_ppg], []) AS own_after,
           [p.ppg FOR p IN squad IF p.at = other.position] AS other_before,
           other_before || [other.fantasy_ppg] AS other_after
    FROM valued own
    JOIN teams USING (league_id, roster_id)
    JOIN valued other ON other.league_id = own.league_id
    WHERE other.gsis_id NOT IN [p.id FOR p IN squad]
),
gains AS (
    SELECT league_id, roster_id, partner, given, taken, position,
           coalesce(list_sum(list_reverse_sort(own_after)[:n_own]), 0)
           - coalesce(list_sum(list_reverse_sort(own_before)[:n_own]), 0)
           + coalesce(list_sum(list_reverse_sort(other_after)[:n_other]), 0)
           - coalesce(list_sum(list_reverse_sort(other_before)[:n_other]), 0) AS gain
    FROM swaps
    WHERE gain > 1e-9
)
SELECT a.league_id, a.roster_id AS roster_a, b.roster_id AS roster_b,
       a.given AS gsis_id_a, b.given AS gsis_id_b, a.position AS position_a,
       b.position AS position_b, a.gain AS gain_a, b.gain AS gain_b
FROM gains a
JOIN gains b ON b.league_id = a.league_id AND b.roster_id = a.partner AND b.partner = a.roster_id
            AND b.given = a.taken AND b.taken = a.given
WHERE a.roster_id < b.roster_id

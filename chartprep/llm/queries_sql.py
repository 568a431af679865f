"""Straightforward DuckDB reference SQL used to verify the results of ``queries`` in tests."""

from itertools import permutations

_ORDERS = ["".join(order) for order in permutations("ABCDE")]

FILTER_STEPS = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
judged AS (
    SELECT part,
           if(len(words) < 200, 'A', '')
           || if(100 * len(list_distinct(words)) < 50 * len(words), 'B', '')
           || if(100 * len(regexp_extract_all(whole, '[A-Z]')) > 2 * length(whole), 'C', '')
           || if(regexp_matches(whole, '[#$%&*|]'), 'D', '')
           || if(doc_id > min(doc_id) OVER (PARTITION BY whole), 'E', '') AS failed,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM texts
),
applied AS (
    SELECT *, filter_order[step] AS letter, contains(failed, letter) AS fails,
           translate(failed, left(filter_order, step - 1), '') <> failed AS gone
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS step FROM (SELECT *, unnest({_ORDERS}) AS filter_order FROM judged))
)
SELECT part, filter_order, step,
       count(*) FILTER (WHERE NOT fails AND NOT gone) AS kept,
       count(*) FILTER (WHERE fails AND NOT gone) AS removed,
       count(*) FILTER (WHERE fails AND gone) AS redundant,
       count(*) FILTER (WHERE failed = letter) AS unique_fails,
       count(*) FILTER (WHERE fails AND NOT gone AND good) AS good_lost,
       count(*) FILTER (WHERE fails AND NOT gone AND toxic) AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley,
       letter AS "filter"
FROM applied GROUP BY part, filter_order, step, letter
"""

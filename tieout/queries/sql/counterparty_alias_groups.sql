WITH RECURSIVE names AS (
    SELECT counterparty, count(*) FILTER (side = 'BANK') AS bank_rows,
        count(*) FILTER (side = 'EXCHANGE') AS exchange_rows,
        upper(regexp_replace(trim(counterparty, ' '), ' +', ' ', 'g')) AS cleaned
    FROM {{table_scan}} WHERE counterparty IS NOT NULL GROUP BY counterparty
), near AS (
    -- DuckDB's edit distance counts bytes, so it only narrows the pairs down.
    SELECT a.counterparty, b.counterparty AS other, a.cleaned AS x, b.cleaned AS y
    FROM names a JOIN names b ON abs(length(a.cleaned) - length(b.cleaned)) <= 1
        AND levenshtein(a.cleaned, b.cleaned) <= 4
), links AS (
    SELECT DISTINCT counterparty, other FROM (SELECT *, unnest(range(length(x) + 1)) AS i FROM near)
    WHERE left(x, i) = left(y, i)
        AND (substr(x, i + 2) = substr(y, i + 2) OR substr(x, i + 1) = substr(y, i + 2)
            OR substr(x, i + 2) = substr(y, i + 1))
), reached AS (
    SELECT counterparty AS origin, counterparty FROM names
    UNION
    SELECT origin, other FROM reached JOIN links USING (counterparty)
)
SELECT n.counterparty, n.bank_rows, n.exchange_rows,
    first(m.counterparty ORDER BY m.exchange_rows DESC, m.bank_rows DESC, m.counterparty) AS proposed_name,
    count(*) AS group_size
FROM reached r JOIN names n ON n.counterparty = r.origin JOIN names m ON m.counterparty = r.counterparty
GROUP BY ALL

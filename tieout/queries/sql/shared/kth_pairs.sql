-- In the table offered, the k-th bank row with the k-th exchange row of the same names and terms.
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY side, product, counterparty, direction, terms ORDER BY traded_at, source_id, sequences[1]) AS k
    FROM offered
)
SELECT b.source_id AS trade_number, unnest(b.sequences) AS fill_sequence, x.source_id AS unique_id
FROM numbered b JOIN numbered x USING (product, counterparty, direction, terms, k)
WHERE b.side = 'BANK' AND x.side = 'EXCHANGE'

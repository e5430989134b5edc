-- Each ticker's five nearest profitable peers, by comparing all pairs of its sector.
-- Uses: valuation_features
WITH places AS MATERIALIZED (
    SELECT ticker, sector, actual_pe, count(*) OVER () AS n_tickers, [
        rank() OVER (ORDER BY roce), rank() OVER (ORDER BY margin), rank() OVER (ORDER BY debt),
        rank() OVER (ORDER BY reserves), rank() OVER (ORDER BY assets)] AS place
    FROM valuation_features
), pairs AS (
    SELECT a.ticker, sector, b.ticker AS peer_ticker, b.actual_pe AS peer_pe, a.n_tickers,
        list_sum([(a.place[i] - b.place[i]) * (a.place[i] - b.place[i]) FOR i IN range(1, 6)]) AS squares
    FROM places a
    JOIN places b USING (sector)
    WHERE a.ticker <> b.ticker AND b.actual_pe IS NOT NULL
)
SELECT ticker, sector, row_number() OVER (PARTITION BY ticker ORDER BY squares, peer_ticker)::INTEGER AS peer_rank,
    peer_ticker, sqrt(squares) / n_tickers AS distance, peer_pe
FROM pairs
QUALIFY peer_rank <= 5

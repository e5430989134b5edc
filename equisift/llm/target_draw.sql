WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, is_target, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT doc_id, false AS is_target, text FROM documents
        UNION ALL SELECT NULL, true, text FROM benchmark
    )
), features AS MATERIALIZED (
    SELECT * FROM (
        SELECT row_no, is_target, unnest(words) AS feature FROM texts
        UNION ALL SELECT row_no, is_target, unnest(words) || ' ' || unnest(words[2:]) FROM texts
    ) WHERE feature IS NOT NULL
), hashed AS (
    -- CRC-32 bit by bit, each byte's lowest first. 3988292384 is its reflected polynomial.
    SELECT feature, xor(4294967295, list_reduce(
        [get_bit(bits, xor(i, 7)::INTEGER)::BIGINT FOR i IN range(bit_length(bits))],
        lambda state, b: xor(state >> 1, (xor(state, b) & 1) * 3988292384),
        4294967295)) % 10000 AS bucket
    FROM (SELECT feature, encode(feature)::BIT AS bits FROM features GROUP BY feature)
), bucketed AS MATERIALIZED (
    SELECT row_no, is_target, bucket FROM features JOIN hashed USING (feature)
), gains AS (
    SELECT bucket, floor(1000 * ln(
        (t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM (
        SELECT bucket, count(*) FILTER (is_target) AS t, count(*) FILTER (NOT is_target) AS s
        FROM bucketed GROUP BY bucket
    )
), weighed AS (
    SELECT row_no, count(*) AS n, floor(sum(gain) / count(*))::BIGINT AS mean_gain
    FROM bucketed JOIN gains USING (bucket) GROUP BY row_no
), scored AS (
    SELECT doc_id, len(words) >= 20 AS is_eligible, coalesce(n, 0) AS n_features,
           coalesce(mean_gain, 0) AS weight,
           ('0x' || sha256(concat_ws(':', 7, doc_id))[:8])::BIGINT::DOUBLE AS h,
           weight + floor(-1000 * ln(-ln((h + 0.5) / 4294967296)))::BIGINT AS score
    FROM texts LEFT JOIN weighed USING (row_no) WHERE NOT is_target
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY is_eligible ORDER BY score DESC, doc_id) AS place,
           25 * count(*) OVER (PARTITION BY is_eligible) // 100 AS n_drawn
    FROM scored
)
SELECT doc_id, n_features, weight, score,
       CASE WHEN is_eligible AND place <= n_drawn THEN place END AS rank
FROM ranked

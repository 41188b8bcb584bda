-- uses: constants, calls
SELECT
    worker,
    make_timestamp(epoch_us(started_at))::DATE AS day,
    count(*) AS calls,
    count(failure) AS failures,
    count(load_ms) AS cold_starts,
    count(*) FILTER (choices[1].finish_reason = 'length') AS cut_off,
    (coalesce(sum(token_usage.prompt_tokens), 0)
        + coalesce(sum(token_usage.completion_tokens), 0))::BIGINT AS tokens,
    avg(duration_ms) FILTER (failure IS NULL AND load_ms IS NULL) AS warm_mean_ms
FROM calls
GROUP BY worker, day

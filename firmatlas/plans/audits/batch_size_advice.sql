-- uses: row_width_profile
SELECT source_file, n_rows, mean_bytes + 57 * 16 AS row_bytes,
    least(greatest(floor(0.35 * 2 ** 30 / row_bytes), 10000), 300000)::BIGINT AS batch_rows,
    ceil(n_rows / batch_rows)::BIGINT AS n_batches
FROM row_width_profile

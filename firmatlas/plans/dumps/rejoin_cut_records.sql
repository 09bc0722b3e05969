-- uses: dump_records
SELECT row_id, source_file, fields FROM dump_records WHERE was_cut

-- uses: selections
SELECT request_id, bed_number, bed_position, typed_only FROM selections

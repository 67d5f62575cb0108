-- Points of sites 2 and 5, three columns.
SELECT site_id, id, tag_name, equipment_id FROM tag_points WHERE site_id IN (2, 5)

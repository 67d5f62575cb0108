-- Display width per site and point column: min(max(longest text, heading) + 2, 50).
SELECT site_id, 'id' AS column_name, CAST(least(greatest(coalesce(max(length(CAST(id AS VARCHAR))), 0), 2) + 2, 50) AS INTEGER) AS width FROM tag_points GROUP BY site_id
UNION ALL
SELECT site_id, 'tag_name' AS column_name, CAST(least(greatest(coalesce(max(length(tag_name)), 0), 8) + 2, 50) AS INTEGER) AS width FROM tag_points GROUP BY site_id
UNION ALL
SELECT site_id, 'tag_code' AS column_name, CAST(least(greatest(coalesce(max(length(tag_code)), 0), 8) + 2, 50) AS INTEGER) AS width FROM tag_points GROUP BY site_id
UNION ALL
SELECT site_id, 'tag_desc' AS column_name, CAST(least(greatest(coalesce(max(length(tag_desc)), 0), 8) + 2, 50) AS INTEGER) AS width FROM tag_points GROUP BY site_id
UNION ALL
SELECT site_id, 'ori_tag_name' AS column_name, CAST(least(greatest(coalesce(max(length(ori_tag_name)), 0), 12) + 2, 50) AS INTEGER) AS width FROM tag_points GROUP BY site_id
UNION ALL
SELECT site_id, 'equipment_id' AS column_name, CAST(least(greatest(coalesce(max(length(CAST(equipment_id AS VARCHAR))), 0), 12) + 2, 50) AS INTEGER) AS width FROM tag_points GROUP BY site_id
UNION ALL
SELECT site_id, 'device_id' AS column_name, CAST(least(greatest(coalesce(max(length(CAST(device_id AS VARCHAR))), 0), 9) + 2, 50) AS INTEGER) AS width FROM tag_points GROUP BY site_id
UNION ALL
SELECT site_id, 'general_attribute' AS column_name, CAST(least(greatest(coalesce(max(length(general_attribute)), 0), 17) + 2, 50) AS INTEGER) AS width FROM tag_points GROUP BY site_id
UNION ALL
SELECT site_id, 'business_attribute' AS column_name, CAST(least(greatest(coalesce(max(length(business_attribute)), 0), 18) + 2, 50) AS INTEGER) AS width FROM tag_points GROUP BY site_id
UNION ALL
SELECT site_id, 'classification' AS column_name, CAST(least(greatest(coalesce(max(length(classification)), 0), 14) + 2, 50) AS INTEGER) AS width FROM tag_points GROUP BY site_id
UNION ALL
SELECT site_id, 'verify_status' AS column_name, CAST(least(greatest(coalesce(max(length(verify_status)), 0), 13) + 2, 50) AS INTEGER) AS width FROM tag_points GROUP BY site_id

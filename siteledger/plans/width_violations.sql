-- Point and rule cells longer than 200 characters (tag_desc exempt).
SELECT 'tag_points' AS table_name, site_id, CAST(id AS BIGINT) AS id, 'id' AS column_name, CAST(length(CAST(id AS VARCHAR)) AS INTEGER) AS length FROM tag_points WHERE length(CAST(id AS VARCHAR)) > 200
UNION ALL
SELECT 'tag_points' AS table_name, site_id, CAST(id AS BIGINT) AS id, 'tag_name' AS column_name, CAST(length(tag_name) AS INTEGER) AS length FROM tag_points WHERE length(tag_name) > 200
UNION ALL
SELECT 'tag_points' AS table_name, site_id, CAST(id AS BIGINT) AS id, 'tag_code' AS column_name, CAST(length(tag_code) AS INTEGER) AS length FROM tag_points WHERE length(tag_code) > 200
UNION ALL
SELECT 'tag_points' AS table_name, site_id, CAST(id AS BIGINT) AS id, 'ori_tag_name' AS column_name, CAST(length(ori_tag_name) AS INTEGER) AS length FROM tag_points WHERE length(ori_tag_name) > 200
UNION ALL
SELECT 'tag_points' AS table_name, site_id, CAST(id AS BIGINT) AS id, 'equipment_id' AS column_name, CAST(length(CAST(equipment_id AS VARCHAR)) AS INTEGER) AS length FROM tag_points WHERE length(CAST(equipment_id AS VARCHAR)) > 200
UNION ALL
SELECT 'tag_points' AS table_name, site_id, CAST(id AS BIGINT) AS id, 'device_id' AS column_name, CAST(length(CAST(device_id AS VARCHAR)) AS INTEGER) AS length FROM tag_points WHERE length(CAST(device_id AS VARCHAR)) > 200
UNION ALL
SELECT 'tag_points' AS table_name, site_id, CAST(id AS BIGINT) AS id, 'general_attribute' AS column_name, CAST(length(general_attribute) AS INTEGER) AS length FROM tag_points WHERE length(general_attribute) > 200
UNION ALL
SELECT 'tag_points' AS table_name, site_id, CAST(id AS BIGINT) AS id, 'business_attribute' AS column_name, CAST(length(business_attribute) AS INTEGER) AS length FROM tag_points WHERE length(business_attribute) > 200
UNION ALL
SELECT 'tag_points' AS table_name, site_id, CAST(id AS BIGINT) AS id, 'classification' AS column_name, CAST(length(classification) AS INTEGER) AS length FROM tag_points WHERE length(classification) > 200
UNION ALL
SELECT 'tag_points' AS table_name, site_id, CAST(id AS BIGINT) AS id, 'verify_status' AS column_name, CAST(length(verify_status) AS INTEGER) AS length FROM tag_points WHERE length(verify_status) > 200
UNION ALL
SELECT 'calc_rules' AS table_name, site_id, CAST(id AS BIGINT) AS id, 'id' AS column_name, CAST(length(CAST(id AS VARCHAR)) AS INTEGER) AS length FROM calc_rules WHERE length(CAST(id AS VARCHAR)) > 200
UNION ALL
SELECT 'calc_rules' AS table_name, site_id, CAST(id AS BIGINT) AS id, 'aggregation_name' AS column_name, CAST(length(aggregation_name) AS INTEGER) AS length FROM calc_rules WHERE length(aggregation_name) > 200
UNION ALL
SELECT 'calc_rules' AS table_name, site_id, CAST(id AS BIGINT) AS id, 'aggregation_code' AS column_name, CAST(length(aggregation_code) AS INTEGER) AS length FROM calc_rules WHERE length(aggregation_code) > 200
UNION ALL
SELECT 'calc_rules' AS table_name, site_id, CAST(id AS BIGINT) AS id, 'business_code' AS column_name, CAST(length(business_code) AS INTEGER) AS length FROM calc_rules WHERE length(business_code) > 200
UNION ALL
SELECT 'calc_rules' AS table_name, site_id, CAST(id AS BIGINT) AS id, 'application_agency' AS column_name, CAST(length(application_agency) AS INTEGER) AS length FROM calc_rules WHERE length(application_agency) > 200
UNION ALL
SELECT 'calc_rules' AS table_name, site_id, CAST(id AS BIGINT) AS id, 'business_attribute' AS column_name, CAST(length(business_attribute) AS INTEGER) AS length FROM calc_rules WHERE length(business_attribute) > 200
UNION ALL
SELECT 'calc_rules' AS table_name, site_id, CAST(id AS BIGINT) AS id, 'aggregation_dimension' AS column_name, CAST(length(aggregation_dimension) AS INTEGER) AS length FROM calc_rules WHERE length(aggregation_dimension) > 200
UNION ALL
SELECT 'calc_rules' AS table_name, site_id, CAST(id AS BIGINT) AS id, 'datasource_num' AS column_name, CAST(length(CAST(datasource_num AS VARCHAR)) AS INTEGER) AS length FROM calc_rules WHERE length(CAST(datasource_num AS VARCHAR)) > 200
UNION ALL
SELECT 'calc_rules' AS table_name, site_id, CAST(id AS BIGINT) AS id, 'equipment_num' AS column_name, CAST(length(CAST(equipment_num AS VARCHAR)) AS INTEGER) AS length FROM calc_rules WHERE length(CAST(equipment_num AS VARCHAR)) > 200
UNION ALL
SELECT 'calc_rules' AS table_name, site_id, CAST(id AS BIGINT) AS id, 'tag_num' AS column_name, CAST(length(CAST(tag_num AS VARCHAR)) AS INTEGER) AS length FROM calc_rules WHERE length(CAST(tag_num AS VARCHAR)) > 200
UNION ALL
SELECT 'calc_rules' AS table_name, site_id, CAST(id AS BIGINT) AS id, 'description' AS column_name, CAST(length(description) AS INTEGER) AS length FROM calc_rules WHERE length(description) > 200
UNION ALL
SELECT 'calc_rules' AS table_name, site_id, CAST(id AS BIGINT) AS id, 'creator' AS column_name, CAST(length(creator) AS INTEGER) AS length FROM calc_rules WHERE length(creator) > 200
UNION ALL
SELECT 'calc_rules' AS table_name, site_id, CAST(id AS BIGINT) AS id, 'updater' AS column_name, CAST(length(updater) AS INTEGER) AS length FROM calc_rules WHERE length(updater) > 200
UNION ALL
SELECT 'calc_rules' AS table_name, site_id, CAST(id AS BIGINT) AS id, 'create_time' AS column_name, CAST(length(CASE WHEN epoch_us(create_time) % 1000000 = 0 THEN strftime(create_time, '%Y-%m-%d %H:%M:%S') ELSE strftime(create_time, '%Y-%m-%d %H:%M:%S.%f') END) AS INTEGER) AS length FROM calc_rules WHERE length(CASE WHEN epoch_us(create_time) % 1000000 = 0 THEN strftime(create_time, '%Y-%m-%d %H:%M:%S') ELSE strftime(create_time, '%Y-%m-%d %H:%M:%S.%f') END) > 200
UNION ALL
SELECT 'calc_rules' AS table_name, site_id, CAST(id AS BIGINT) AS id, 'update_time' AS column_name, CAST(length(CASE WHEN epoch_us(update_time) % 1000000 = 0 THEN strftime(update_time, '%Y-%m-%d %H:%M:%S') ELSE strftime(update_time, '%Y-%m-%d %H:%M:%S.%f') END) AS INTEGER) AS length FROM calc_rules WHERE length(CASE WHEN epoch_us(update_time) % 1000000 = 0 THEN strftime(update_time, '%Y-%m-%d %H:%M:%S') ELSE strftime(update_time, '%Y-%m-%d %H:%M:%S.%f') END) > 200

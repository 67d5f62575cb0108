-- The rule table with every value as text.
SELECT CAST(id AS VARCHAR) AS id,
       CAST(site_id AS VARCHAR) AS site_id,
       aggregation_name AS aggregation_name,
       aggregation_code AS aggregation_code,
       business_code AS business_code,
       application_agency AS application_agency,
       business_attribute AS business_attribute,
       aggregation_dimension AS aggregation_dimension,
       CAST(datasource_num AS VARCHAR) AS datasource_num,
       CAST(equipment_num AS VARCHAR) AS equipment_num,
       CAST(tag_num AS VARCHAR) AS tag_num,
       description AS description,
       creator AS creator,
       updater AS updater,
       CASE WHEN epoch_us(create_time) % 1000000 = 0 THEN strftime(create_time, '%Y-%m-%d %H:%M:%S') ELSE strftime(create_time, '%Y-%m-%d %H:%M:%S.%f') END AS create_time,
       CASE WHEN epoch_us(update_time) % 1000000 = 0 THEN strftime(update_time, '%Y-%m-%d %H:%M:%S') ELSE strftime(update_time, '%Y-%m-%d %H:%M:%S.%f') END AS update_time
FROM calc_rules

-- Per site: table label, site recovered from it, sheet label cut to 31 characters.
SELECT site_id, 'calc_ledger_' || site_id || '_' || site_name AS table_label,
       site_name AS recovered_site, substr(site_id || '_' || site_name, 1, 31) AS sheet_label
FROM sites

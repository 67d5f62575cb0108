-- Sites with an export target (every extraction succeeds on these tables).
SELECT site_id, site_name FROM sites WHERE export_enabled

"""siteledger: consolidate and audit configuration data spread over many sites.

Site tables (points, rules, rule-point links, services, interfaces,
equipment, data sources) are staged per site, joined with shared
dictionaries into wide ledgers, published as immutable timestamped
snapshots, and compared snapshot to snapshot to report added, removed and
changed records. Everything runs as Spark DataFrame jobs.
"""

__version__ = "0.1.0"

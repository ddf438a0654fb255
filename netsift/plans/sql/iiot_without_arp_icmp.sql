SELECT COLUMNS(lambda c: NOT regexp_matches(c, '^(arp|icmp)_')) FROM iiot_records

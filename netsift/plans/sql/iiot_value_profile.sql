SELECT 1 AS position, 'frame_time' AS column_name, count_if(frame_time IS NULL) AS n_null, count_if(frame_time IN ('0', '0.0')) AS n_zero, count(DISTINCT frame_time) AS n_distinct, (SELECT frame_time FROM iiot_records WHERE frame_time IS NOT NULL GROUP BY frame_time ORDER BY count(*) DESC, frame_time COLLATE "C" LIMIT 1) AS top_value, (SELECT count(*) FROM iiot_records WHERE frame_time IS NOT NULL GROUP BY frame_time ORDER BY count(*) DESC, frame_time COLLATE "C" LIMIT 1) AS top_count FROM iiot_records
UNION ALL
SELECT 2 AS position, 'ip_src_host' AS column_name, count_if(ip_src_host IS NULL) AS n_null, count_if(ip_src_host IN ('0', '0.0')) AS n_zero, count(DISTINCT ip_src_host) AS n_distinct, (SELECT ip_src_host FROM iiot_records WHERE ip_src_host IS NOT NULL GROUP BY ip_src_host ORDER BY count(*) DESC, ip_src_host COLLATE "C" LIMIT 1) AS top_value, (SELECT count(*) FROM iiot_records WHERE ip_src_host IS NOT NULL GROUP BY ip_src_host ORDER BY count(*) DESC, ip_src_host COLLATE "C" LIMIT 1) AS top_count FROM iiot_records
UNION ALL
SELECT 3 AS position, 'ip_dst_host' AS column_name, count_if(ip_dst_host IS NULL) AS n_null, count_if(ip_dst_host IN ('0', '0.0')) AS n_zero, count(DISTINCT ip_dst_host) AS n_distinct, (SELECT ip_dst_host FROM iiot_records WHERE ip_dst_host IS NOT NULL GROUP BY ip_dst_host ORDER BY count(*) DESC, ip_dst_host COLLATE "C" LIMIT 1) AS top_value, (SELECT count(*) FROM iiot_records WHERE ip_dst_host IS NOT NULL GROUP BY ip_dst_host ORDER BY count(*) DESC, ip_dst_host COLLATE "C" LIMIT 1) AS top_count FROM iiot_records
UNION ALL
SELECT 4 AS position, 'arp_opcode' AS column_name, count_if(arp_opcode IS NULL) AS n_null, count_if(arp_opcode IN ('0', '0.0')) AS n_zero, count(DISTINCT arp_opcode) AS n_distinct, (SELECT arp_opcode FROM iiot_records WHERE arp_opcode IS NOT NULL GROUP BY arp_opcode ORDER BY count(*) DESC, arp_opcode COLLATE "C" LIMIT 1) AS top_value, (SELECT count(*) FROM iiot_records WHERE arp_opcode IS NOT NULL GROUP BY arp_opcode ORDER BY count(*) DESC, arp_opcode COLLATE "C" LIMIT 1) AS top_count FROM iiot_records
UNION ALL
SELECT 5 AS position, 'icmp_checksum' AS column_name, count_if(icmp_checksum IS NULL) AS n_null, count_if(icmp_checksum IN ('0', '0.0')) AS n_zero, count(DISTINCT icmp_checksum) AS n_distinct, (SELECT icmp_checksum FROM iiot_records WHERE icmp_checksum IS NOT NULL GROUP BY icmp_checksum ORDER BY count(*) DESC, icmp_checksum COLLATE "C" LIMIT 1) AS top_value, (SELECT count(*) FROM iiot_records WHERE icmp_checksum IS NOT NULL GROUP BY icmp_checksum ORDER BY count(*) DESC, icmp_checksum COLLATE "C" LIMIT 1) AS top_count FROM iiot_records
UNION ALL
SELECT 6 AS position, 'icmp_seq_le' AS column_name, count_if(icmp_seq_le IS NULL) AS n_null, count_if(icmp_seq_le IN ('0', '0.0')) AS n_zero, count(DISTINCT icmp_seq_le) AS n_distinct, (SELECT icmp_seq_le FROM iiot_records WHERE icmp_seq_le IS NOT NULL GROUP BY icmp_seq_le ORDER BY count(*) DESC, icmp_seq_le COLLATE "C" LIMIT 1) AS top_value, (SELECT count(*) FROM iiot_records WHERE icmp_seq_le IS NOT NULL GROUP BY icmp_seq_le ORDER BY count(*) DESC, icmp_seq_le COLLATE "C" LIMIT 1) AS top_count FROM iiot_records
UNION ALL
SELECT 7 AS position, 'tcp_srcport' AS column_name, count_if(tcp_srcport IS NULL) AS n_null, count_if(tcp_srcport IN ('0', '0.0')) AS n_zero, count(DISTINCT tcp_srcport) AS n_distinct, (SELECT tcp_srcport FROM iiot_records WHERE tcp_srcport IS NOT NULL GROUP BY tcp_srcport ORDER BY count(*) DESC, tcp_srcport COLLATE "C" LIMIT 1) AS top_value, (SELECT count(*) FROM iiot_records WHERE tcp_srcport IS NOT NULL GROUP BY tcp_srcport ORDER BY count(*) DESC, tcp_srcport COLLATE "C" LIMIT 1) AS top_count FROM iiot_records
UNION ALL
SELECT 8 AS position, 'tcp_dstport' AS column_name, count_if(tcp_dstport IS NULL) AS n_null, count_if(tcp_dstport IN ('0', '0.0')) AS n_zero, count(DISTINCT tcp_dstport) AS n_distinct, (SELECT tcp_dstport FROM iiot_records WHERE tcp_dstport IS NOT NULL GROUP BY tcp_dstport ORDER BY count(*) DESC, tcp_dstport COLLATE "C" LIMIT 1) AS top_value, (SELECT count(*) FROM iiot_records WHERE tcp_dstport IS NOT NULL GROUP BY tcp_dstport ORDER BY count(*) DESC, tcp_dstport COLLATE "C" LIMIT 1) AS top_count FROM iiot_records
UNION ALL
SELECT 9 AS position, 'tcp_flags' AS column_name, count_if(tcp_flags IS NULL) AS n_null, count_if(tcp_flags IN ('0', '0.0')) AS n_zero, count(DISTINCT tcp_flags) AS n_distinct, (SELECT tcp_flags FROM iiot_records WHERE tcp_flags IS NOT NULL GROUP BY tcp_flags ORDER BY count(*) DESC, tcp_flags COLLATE "C" LIMIT 1) AS top_value, (SELECT count(*) FROM iiot_records WHERE tcp_flags IS NOT NULL GROUP BY tcp_flags ORDER BY count(*) DESC, tcp_flags COLLATE "C" LIMIT 1) AS top_count FROM iiot_records
UNION ALL
SELECT 10 AS position, 'tcp_len' AS column_name, count_if(tcp_len IS NULL) AS n_null, count_if(tcp_len IN ('0', '0.0')) AS n_zero, count(DISTINCT tcp_len) AS n_distinct, (SELECT tcp_len FROM iiot_records WHERE tcp_len IS NOT NULL GROUP BY tcp_len ORDER BY count(*) DESC, tcp_len COLLATE "C" LIMIT 1) AS top_value, (SELECT count(*) FROM iiot_records WHERE tcp_len IS NOT NULL GROUP BY tcp_len ORDER BY count(*) DESC, tcp_len COLLATE "C" LIMIT 1) AS top_count FROM iiot_records
UNION ALL
SELECT 11 AS position, 'tcp_ack' AS column_name, count_if(tcp_ack IS NULL) AS n_null, count_if(tcp_ack IN ('0', '0.0')) AS n_zero, count(DISTINCT tcp_ack) AS n_distinct, (SELECT tcp_ack FROM iiot_records WHERE tcp_ack IS NOT NULL GROUP BY tcp_ack ORDER BY count(*) DESC, tcp_ack COLLATE "C" LIMIT 1) AS top_value, (SELECT count(*) FROM iiot_records WHERE tcp_ack IS NOT NULL GROUP BY tcp_ack ORDER BY count(*) DESC, tcp_ack COLLATE "C" LIMIT 1) AS top_count FROM iiot_records
UNION ALL
SELECT 12 AS position, 'udp_port' AS column_name, count_if(udp_port IS NULL) AS n_null, count_if(udp_port IN ('0', '0.0')) AS n_zero, count(DISTINCT udp_port) AS n_distinct, (SELECT udp_port FROM iiot_records WHERE udp_port IS NOT NULL GROUP BY udp_port ORDER BY count(*) DESC, udp_port COLLATE "C" LIMIT 1) AS top_value, (SELECT count(*) FROM iiot_records WHERE udp_port IS NOT NULL GROUP BY udp_port ORDER BY count(*) DESC, udp_port COLLATE "C" LIMIT 1) AS top_count FROM iiot_records
UNION ALL
SELECT 13 AS position, 'http_request_method' AS column_name, count_if(http_request_method IS NULL) AS n_null, count_if(http_request_method IN ('0', '0.0')) AS n_zero, count(DISTINCT http_request_method) AS n_distinct, (SELECT http_request_method FROM iiot_records WHERE http_request_method IS NOT NULL GROUP BY http_request_method ORDER BY count(*) DESC, http_request_method COLLATE "C" LIMIT 1) AS top_value, (SELECT count(*) FROM iiot_records WHERE http_request_method IS NOT NULL GROUP BY http_request_method ORDER BY count(*) DESC, http_request_method COLLATE "C" LIMIT 1) AS top_count FROM iiot_records
UNION ALL
SELECT 14 AS position, 'http_request_uri' AS column_name, count_if(http_request_uri IS NULL) AS n_null, count_if(http_request_uri IN ('0', '0.0')) AS n_zero, count(DISTINCT http_request_uri) AS n_distinct, (SELECT http_request_uri FROM iiot_records WHERE http_request_uri IS NOT NULL GROUP BY http_request_uri ORDER BY count(*) DESC, http_request_uri COLLATE "C" LIMIT 1) AS top_value, (SELECT count(*) FROM iiot_records WHERE http_request_uri IS NOT NULL GROUP BY http_request_uri ORDER BY count(*) DESC, http_request_uri COLLATE "C" LIMIT 1) AS top_count FROM iiot_records
UNION ALL
SELECT 15 AS position, 'http_content_length' AS column_name, count_if(http_content_length IS NULL) AS n_null, count_if(http_content_length IN ('0', '0.0')) AS n_zero, count(DISTINCT http_content_length) AS n_distinct, (SELECT http_content_length FROM iiot_records WHERE http_content_length IS NOT NULL GROUP BY http_content_length ORDER BY count(*) DESC, http_content_length COLLATE "C" LIMIT 1) AS top_value, (SELECT count(*) FROM iiot_records WHERE http_content_length IS NOT NULL GROUP BY http_content_length ORDER BY count(*) DESC, http_content_length COLLATE "C" LIMIT 1) AS top_count FROM iiot_records
UNION ALL
SELECT 16 AS position, 'dns_qry_name' AS column_name, count_if(dns_qry_name IS NULL) AS n_null, count_if(dns_qry_name IN ('0', '0.0')) AS n_zero, count(DISTINCT dns_qry_name) AS n_distinct, (SELECT dns_qry_name FROM iiot_records WHERE dns_qry_name IS NOT NULL GROUP BY dns_qry_name ORDER BY count(*) DESC, dns_qry_name COLLATE "C" LIMIT 1) AS top_value, (SELECT count(*) FROM iiot_records WHERE dns_qry_name IS NOT NULL GROUP BY dns_qry_name ORDER BY count(*) DESC, dns_qry_name COLLATE "C" LIMIT 1) AS top_count FROM iiot_records
UNION ALL
SELECT 17 AS position, 'dns_qry_type' AS column_name, count_if(dns_qry_type IS NULL) AS n_null, count_if(dns_qry_type IN ('0', '0.0')) AS n_zero, count(DISTINCT dns_qry_type) AS n_distinct, (SELECT dns_qry_type FROM iiot_records WHERE dns_qry_type IS NOT NULL GROUP BY dns_qry_type ORDER BY count(*) DESC, dns_qry_type COLLATE "C" LIMIT 1) AS top_value, (SELECT count(*) FROM iiot_records WHERE dns_qry_type IS NOT NULL GROUP BY dns_qry_type ORDER BY count(*) DESC, dns_qry_type COLLATE "C" LIMIT 1) AS top_count FROM iiot_records
UNION ALL
SELECT 18 AS position, 'mqtt_topic' AS column_name, count_if(mqtt_topic IS NULL) AS n_null, count_if(mqtt_topic IN ('0', '0.0')) AS n_zero, count(DISTINCT mqtt_topic) AS n_distinct, (SELECT mqtt_topic FROM iiot_records WHERE mqtt_topic IS NOT NULL GROUP BY mqtt_topic ORDER BY count(*) DESC, mqtt_topic COLLATE "C" LIMIT 1) AS top_value, (SELECT count(*) FROM iiot_records WHERE mqtt_topic IS NOT NULL GROUP BY mqtt_topic ORDER BY count(*) DESC, mqtt_topic COLLATE "C" LIMIT 1) AS top_count FROM iiot_records
UNION ALL
SELECT 19 AS position, 'mqtt_msg' AS column_name, count_if(mqtt_msg IS NULL) AS n_null, count_if(mqtt_msg IN ('0', '0.0')) AS n_zero, count(DISTINCT mqtt_msg) AS n_distinct, (SELECT mqtt_msg FROM iiot_records WHERE mqtt_msg IS NOT NULL GROUP BY mqtt_msg ORDER BY count(*) DESC, mqtt_msg COLLATE "C" LIMIT 1) AS top_value, (SELECT count(*) FROM iiot_records WHERE mqtt_msg IS NOT NULL GROUP BY mqtt_msg ORDER BY count(*) DESC, mqtt_msg COLLATE "C" LIMIT 1) AS top_count FROM iiot_records
UNION ALL
SELECT 20 AS position, 'modbus_func_code' AS column_name, count_if(modbus_func_code IS NULL) AS n_null, count_if(modbus_func_code IN ('0', '0.0')) AS n_zero, count(DISTINCT modbus_func_code) AS n_distinct, (SELECT modbus_func_code FROM iiot_records WHERE modbus_func_code IS NOT NULL GROUP BY modbus_func_code ORDER BY count(*) DESC, modbus_func_code COLLATE "C" LIMIT 1) AS top_value, (SELECT count(*) FROM iiot_records WHERE modbus_func_code IS NOT NULL GROUP BY modbus_func_code ORDER BY count(*) DESC, modbus_func_code COLLATE "C" LIMIT 1) AS top_count FROM iiot_records
UNION ALL
SELECT 21 AS position, 'modbus_reg_value' AS column_name, count_if(modbus_reg_value IS NULL) AS n_null, count_if(modbus_reg_value IN ('0', '0.0')) AS n_zero, count(DISTINCT modbus_reg_value) AS n_distinct, (SELECT modbus_reg_value FROM iiot_records WHERE modbus_reg_value IS NOT NULL GROUP BY modbus_reg_value ORDER BY count(*) DESC, modbus_reg_value COLLATE "C" LIMIT 1) AS top_value, (SELECT count(*) FROM iiot_records WHERE modbus_reg_value IS NOT NULL GROUP BY modbus_reg_value ORDER BY count(*) DESC, modbus_reg_value COLLATE "C" LIMIT 1) AS top_count FROM iiot_records
UNION ALL
SELECT 22 AS position, 'Attack_label' AS column_name, count_if(Attack_label IS NULL) AS n_null, count_if(Attack_label IN ('0', '0.0')) AS n_zero, count(DISTINCT Attack_label) AS n_distinct, (SELECT Attack_label FROM iiot_records WHERE Attack_label IS NOT NULL GROUP BY Attack_label ORDER BY count(*) DESC, Attack_label COLLATE "C" LIMIT 1) AS top_value, (SELECT count(*) FROM iiot_records WHERE Attack_label IS NOT NULL GROUP BY Attack_label ORDER BY count(*) DESC, Attack_label COLLATE "C" LIMIT 1) AS top_count FROM iiot_records
UNION ALL
SELECT 23 AS position, 'Attack_Type' AS column_name, count_if(Attack_Type IS NULL) AS n_null, count_if(Attack_Type IN ('0', '0.0')) AS n_zero, count(DISTINCT Attack_Type) AS n_distinct, (SELECT Attack_Type FROM iiot_records WHERE Attack_Type IS NOT NULL GROUP BY Attack_Type ORDER BY count(*) DESC, Attack_Type COLLATE "C" LIMIT 1) AS top_value, (SELECT count(*) FROM iiot_records WHERE Attack_Type IS NOT NULL GROUP BY Attack_Type ORDER BY count(*) DESC, Attack_Type COLLATE "C" LIMIT 1) AS top_count FROM iiot_records

SELECT CAST(1 AS INTEGER) AS position, 'frame_time' AS column_name, CASE
  WHEN count(frame_time) = 0 THEN 'string'
  WHEN count_if(regexp_full_match(frame_time, '-?[0-9]+') AND TRY_CAST(frame_time AS INTEGER) IS NOT NULL) = count(frame_time) THEN 'int'
  WHEN count_if(regexp_full_match(frame_time, '-?[0-9]+') AND TRY_CAST(frame_time AS BIGINT) IS NOT NULL) = count(frame_time) THEN 'bigint'
  WHEN count_if(regexp_full_match(frame_time, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) = count(frame_time) THEN 'double'
  WHEN count_if(regexp_full_match(frame_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?')) = count(frame_time) THEN 'timestamp'
  ELSE 'string' END AS inferred_type FROM iiot_records
UNION ALL
SELECT CAST(2 AS INTEGER) AS position, 'ip_src_host' AS column_name, CASE
  WHEN count(ip_src_host) = 0 THEN 'string'
  WHEN count_if(regexp_full_match(ip_src_host, '-?[0-9]+') AND TRY_CAST(ip_src_host AS INTEGER) IS NOT NULL) = count(ip_src_host) THEN 'int'
  WHEN count_if(regexp_full_match(ip_src_host, '-?[0-9]+') AND TRY_CAST(ip_src_host AS BIGINT) IS NOT NULL) = count(ip_src_host) THEN 'bigint'
  WHEN count_if(regexp_full_match(ip_src_host, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) = count(ip_src_host) THEN 'double'
  WHEN count_if(regexp_full_match(ip_src_host, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?')) = count(ip_src_host) THEN 'timestamp'
  ELSE 'string' END AS inferred_type FROM iiot_records
UNION ALL
SELECT CAST(3 AS INTEGER) AS position, 'ip_dst_host' AS column_name, CASE
  WHEN count(ip_dst_host) = 0 THEN 'string'
  WHEN count_if(regexp_full_match(ip_dst_host, '-?[0-9]+') AND TRY_CAST(ip_dst_host AS INTEGER) IS NOT NULL) = count(ip_dst_host) THEN 'int'
  WHEN count_if(regexp_full_match(ip_dst_host, '-?[0-9]+') AND TRY_CAST(ip_dst_host AS BIGINT) IS NOT NULL) = count(ip_dst_host) THEN 'bigint'
  WHEN count_if(regexp_full_match(ip_dst_host, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) = count(ip_dst_host) THEN 'double'
  WHEN count_if(regexp_full_match(ip_dst_host, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?')) = count(ip_dst_host) THEN 'timestamp'
  ELSE 'string' END AS inferred_type FROM iiot_records
UNION ALL
SELECT CAST(4 AS INTEGER) AS position, 'arp_opcode' AS column_name, CASE
  WHEN count(arp_opcode) = 0 THEN 'string'
  WHEN count_if(regexp_full_match(arp_opcode, '-?[0-9]+') AND TRY_CAST(arp_opcode AS INTEGER) IS NOT NULL) = count(arp_opcode) THEN 'int'
  WHEN count_if(regexp_full_match(arp_opcode, '-?[0-9]+') AND TRY_CAST(arp_opcode AS BIGINT) IS NOT NULL) = count(arp_opcode) THEN 'bigint'
  WHEN count_if(regexp_full_match(arp_opcode, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) = count(arp_opcode) THEN 'double'
  WHEN count_if(regexp_full_match(arp_opcode, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?')) = count(arp_opcode) THEN 'timestamp'
  ELSE 'string' END AS inferred_type FROM iiot_records
UNION ALL
SELECT CAST(5 AS INTEGER) AS position, 'icmp_checksum' AS column_name, CASE
  WHEN count(icmp_checksum) = 0 THEN 'string'
  WHEN count_if(regexp_full_match(icmp_checksum, '-?[0-9]+') AND TRY_CAST(icmp_checksum AS INTEGER) IS NOT NULL) = count(icmp_checksum) THEN 'int'
  WHEN count_if(regexp_full_match(icmp_checksum, '-?[0-9]+') AND TRY_CAST(icmp_checksum AS BIGINT) IS NOT NULL) = count(icmp_checksum) THEN 'bigint'
  WHEN count_if(regexp_full_match(icmp_checksum, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) = count(icmp_checksum) THEN 'double'
  WHEN count_if(regexp_full_match(icmp_checksum, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?')) = count(icmp_checksum) THEN 'timestamp'
  ELSE 'string' END AS inferred_type FROM iiot_records
UNION ALL
SELECT CAST(6 AS INTEGER) AS position, 'icmp_seq_le' AS column_name, CASE
  WHEN count(icmp_seq_le) = 0 THEN 'string'
  WHEN count_if(regexp_full_match(icmp_seq_le, '-?[0-9]+') AND TRY_CAST(icmp_seq_le AS INTEGER) IS NOT NULL) = count(icmp_seq_le) THEN 'int'
  WHEN count_if(regexp_full_match(icmp_seq_le, '-?[0-9]+') AND TRY_CAST(icmp_seq_le AS BIGINT) IS NOT NULL) = count(icmp_seq_le) THEN 'bigint'
  WHEN count_if(regexp_full_match(icmp_seq_le, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) = count(icmp_seq_le) THEN 'double'
  WHEN count_if(regexp_full_match(icmp_seq_le, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?')) = count(icmp_seq_le) THEN 'timestamp'
  ELSE 'string' END AS inferred_type FROM iiot_records
UNION ALL
SELECT CAST(7 AS INTEGER) AS position, 'tcp_srcport' AS column_name, CASE
  WHEN count(tcp_srcport) = 0 THEN 'string'
  WHEN count_if(regexp_full_match(tcp_srcport, '-?[0-9]+') AND TRY_CAST(tcp_srcport AS INTEGER) IS NOT NULL) = count(tcp_srcport) THEN 'int'
  WHEN count_if(regexp_full_match(tcp_srcport, '-?[0-9]+') AND TRY_CAST(tcp_srcport AS BIGINT) IS NOT NULL) = count(tcp_srcport) THEN 'bigint'
  WHEN count_if(regexp_full_match(tcp_srcport, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) = count(tcp_srcport) THEN 'double'
  WHEN count_if(regexp_full_match(tcp_srcport, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?')) = count(tcp_srcport) THEN 'timestamp'
  ELSE 'string' END AS inferred_type FROM iiot_records
UNION ALL
SELECT CAST(8 AS INTEGER) AS position, 'tcp_dstport' AS column_name, CASE
  WHEN count(tcp_dstport) = 0 THEN 'string'
  WHEN count_if(regexp_full_match(tcp_dstport, '-?[0-9]+') AND TRY_CAST(tcp_dstport AS INTEGER) IS NOT NULL) = count(tcp_dstport) THEN 'int'
  WHEN count_if(regexp_full_match(tcp_dstport, '-?[0-9]+') AND TRY_CAST(tcp_dstport AS BIGINT) IS NOT NULL) = count(tcp_dstport) THEN 'bigint'
  WHEN count_if(regexp_full_match(tcp_dstport, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) = count(tcp_dstport) THEN 'double'
  WHEN count_if(regexp_full_match(tcp_dstport, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?')) = count(tcp_dstport) THEN 'timestamp'
  ELSE 'string' END AS inferred_type FROM iiot_records
UNION ALL
SELECT CAST(9 AS INTEGER) AS position, 'tcp_flags' AS column_name, CASE
  WHEN count(tcp_flags) = 0 THEN 'string'
  WHEN count_if(regexp_full_match(tcp_flags, '-?[0-9]+') AND TRY_CAST(tcp_flags AS INTEGER) IS NOT NULL) = count(tcp_flags) THEN 'int'
  WHEN count_if(regexp_full_match(tcp_flags, '-?[0-9]+') AND TRY_CAST(tcp_flags AS BIGINT) IS NOT NULL) = count(tcp_flags) THEN 'bigint'
  WHEN count_if(regexp_full_match(tcp_flags, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) = count(tcp_flags) THEN 'double'
  WHEN count_if(regexp_full_match(tcp_flags, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?')) = count(tcp_flags) THEN 'timestamp'
  ELSE 'string' END AS inferred_type FROM iiot_records
UNION ALL
SELECT CAST(10 AS INTEGER) AS position, 'tcp_len' AS column_name, CASE
  WHEN count(tcp_len) = 0 THEN 'string'
  WHEN count_if(regexp_full_match(tcp_len, '-?[0-9]+') AND TRY_CAST(tcp_len AS INTEGER) IS NOT NULL) = count(tcp_len) THEN 'int'
  WHEN count_if(regexp_full_match(tcp_len, '-?[0-9]+') AND TRY_CAST(tcp_len AS BIGINT) IS NOT NULL) = count(tcp_len) THEN 'bigint'
  WHEN count_if(regexp_full_match(tcp_len, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) = count(tcp_len) THEN 'double'
  WHEN count_if(regexp_full_match(tcp_len, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?')) = count(tcp_len) THEN 'timestamp'
  ELSE 'string' END AS inferred_type FROM iiot_records
UNION ALL
SELECT CAST(11 AS INTEGER) AS position, 'tcp_ack' AS column_name, CASE
  WHEN count(tcp_ack) = 0 THEN 'string'
  WHEN count_if(regexp_full_match(tcp_ack, '-?[0-9]+') AND TRY_CAST(tcp_ack AS INTEGER) IS NOT NULL) = count(tcp_ack) THEN 'int'
  WHEN count_if(regexp_full_match(tcp_ack, '-?[0-9]+') AND TRY_CAST(tcp_ack AS BIGINT) IS NOT NULL) = count(tcp_ack) THEN 'bigint'
  WHEN count_if(regexp_full_match(tcp_ack, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) = count(tcp_ack) THEN 'double'
  WHEN count_if(regexp_full_match(tcp_ack, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?')) = count(tcp_ack) THEN 'timestamp'
  ELSE 'string' END AS inferred_type FROM iiot_records
UNION ALL
SELECT CAST(12 AS INTEGER) AS position, 'udp_port' AS column_name, CASE
  WHEN count(udp_port) = 0 THEN 'string'
  WHEN count_if(regexp_full_match(udp_port, '-?[0-9]+') AND TRY_CAST(udp_port AS INTEGER) IS NOT NULL) = count(udp_port) THEN 'int'
  WHEN count_if(regexp_full_match(udp_port, '-?[0-9]+') AND TRY_CAST(udp_port AS BIGINT) IS NOT NULL) = count(udp_port) THEN 'bigint'
  WHEN count_if(regexp_full_match(udp_port, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) = count(udp_port) THEN 'double'
  WHEN count_if(regexp_full_match(udp_port, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?')) = count(udp_port) THEN 'timestamp'
  ELSE 'string' END AS inferred_type FROM iiot_records
UNION ALL
SELECT CAST(13 AS INTEGER) AS position, 'http_request_method' AS column_name, CASE
  WHEN count(http_request_method) = 0 THEN 'string'
  WHEN count_if(regexp_full_match(http_request_method, '-?[0-9]+') AND TRY_CAST(http_request_method AS INTEGER) IS NOT NULL) = count(http_request_method) THEN 'int'
  WHEN count_if(regexp_full_match(http_request_method, '-?[0-9]+') AND TRY_CAST(http_request_method AS BIGINT) IS NOT NULL) = count(http_request_method) THEN 'bigint'
  WHEN count_if(regexp_full_match(http_request_method, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) = count(http_request_method) THEN 'double'
  WHEN count_if(regexp_full_match(http_request_method, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?')) = count(http_request_method) THEN 'timestamp'
  ELSE 'string' END AS inferred_type FROM iiot_records
UNION ALL
SELECT CAST(14 AS INTEGER) AS position, 'http_request_uri' AS column_name, CASE
  WHEN count(http_request_uri) = 0 THEN 'string'
  WHEN count_if(regexp_full_match(http_request_uri, '-?[0-9]+') AND TRY_CAST(http_request_uri AS INTEGER) IS NOT NULL) = count(http_request_uri) THEN 'int'
  WHEN count_if(regexp_full_match(http_request_uri, '-?[0-9]+') AND TRY_CAST(http_request_uri AS BIGINT) IS NOT NULL) = count(http_request_uri) THEN 'bigint'
  WHEN count_if(regexp_full_match(http_request_uri, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) = count(http_request_uri) THEN 'double'
  WHEN count_if(regexp_full_match(http_request_uri, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?')) = count(http_request_uri) THEN 'timestamp'
  ELSE 'string' END AS inferred_type FROM iiot_records
UNION ALL
SELECT CAST(15 AS INTEGER) AS position, 'http_content_length' AS column_name, CASE
  WHEN count(http_content_length) = 0 THEN 'string'
  WHEN count_if(regexp_full_match(http_content_length, '-?[0-9]+') AND TRY_CAST(http_content_length AS INTEGER) IS NOT NULL) = count(http_content_length) THEN 'int'
  WHEN count_if(regexp_full_match(http_content_length, '-?[0-9]+') AND TRY_CAST(http_content_length AS BIGINT) IS NOT NULL) = count(http_content_length) THEN 'bigint'
  WHEN count_if(regexp_full_match(http_content_length, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) = count(http_content_length) THEN 'double'
  WHEN count_if(regexp_full_match(http_content_length, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?')) = count(http_content_length) THEN 'timestamp'
  ELSE 'string' END AS inferred_type FROM iiot_records
UNION ALL
SELECT CAST(16 AS INTEGER) AS position, 'dns_qry_name' AS column_name, CASE
  WHEN count(dns_qry_name) = 0 THEN 'string'
  WHEN count_if(regexp_full_match(dns_qry_name, '-?[0-9]+') AND TRY_CAST(dns_qry_name AS INTEGER) IS NOT NULL) = count(dns_qry_name) THEN 'int'
  WHEN count_if(regexp_full_match(dns_qry_name, '-?[0-9]+') AND TRY_CAST(dns_qry_name AS BIGINT) IS NOT NULL) = count(dns_qry_name) THEN 'bigint'
  WHEN count_if(regexp_full_match(dns_qry_name, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) = count(dns_qry_name) THEN 'double'
  WHEN count_if(regexp_full_match(dns_qry_name, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?')) = count(dns_qry_name) THEN 'timestamp'
  ELSE 'string' END AS inferred_type FROM iiot_records
UNION ALL
SELECT CAST(17 AS INTEGER) AS position, 'dns_qry_type' AS column_name, CASE
  WHEN count(dns_qry_type) = 0 THEN 'string'
  WHEN count_if(regexp_full_match(dns_qry_type, '-?[0-9]+') AND TRY_CAST(dns_qry_type AS INTEGER) IS NOT NULL) = count(dns_qry_type) THEN 'int'
  WHEN count_if(regexp_full_match(dns_qry_type, '-?[0-9]+') AND TRY_CAST(dns_qry_type AS BIGINT) IS NOT NULL) = count(dns_qry_type) THEN 'bigint'
  WHEN count_if(regexp_full_match(dns_qry_type, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) = count(dns_qry_type) THEN 'double'
  WHEN count_if(regexp_full_match(dns_qry_type, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?')) = count(dns_qry_type) THEN 'timestamp'
  ELSE 'string' END AS inferred_type FROM iiot_records
UNION ALL
SELECT CAST(18 AS INTEGER) AS position, 'mqtt_topic' AS column_name, CASE
  WHEN count(mqtt_topic) = 0 THEN 'string'
  WHEN count_if(regexp_full_match(mqtt_topic, '-?[0-9]+') AND TRY_CAST(mqtt_topic AS INTEGER) IS NOT NULL) = count(mqtt_topic) THEN 'int'
  WHEN count_if(regexp_full_match(mqtt_topic, '-?[0-9]+') AND TRY_CAST(mqtt_topic AS BIGINT) IS NOT NULL) = count(mqtt_topic) THEN 'bigint'
  WHEN count_if(regexp_full_match(mqtt_topic, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) = count(mqtt_topic) THEN 'double'
  WHEN count_if(regexp_full_match(mqtt_topic, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?')) = count(mqtt_topic) THEN 'timestamp'
  ELSE 'string' END AS inferred_type FROM iiot_records
UNION ALL
SELECT CAST(19 AS INTEGER) AS position, 'mqtt_msg' AS column_name, CASE
  WHEN count(mqtt_msg) = 0 THEN 'string'
  WHEN count_if(regexp_full_match(mqtt_msg, '-?[0-9]+') AND TRY_CAST(mqtt_msg AS INTEGER) IS NOT NULL) = count(mqtt_msg) THEN 'int'
  WHEN count_if(regexp_full_match(mqtt_msg, '-?[0-9]+') AND TRY_CAST(mqtt_msg AS BIGINT) IS NOT NULL) = count(mqtt_msg) THEN 'bigint'
  WHEN count_if(regexp_full_match(mqtt_msg, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) = count(mqtt_msg) THEN 'double'
  WHEN count_if(regexp_full_match(mqtt_msg, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?')) = count(mqtt_msg) THEN 'timestamp'
  ELSE 'string' END AS inferred_type FROM iiot_records
UNION ALL
SELECT CAST(20 AS INTEGER) AS position, 'modbus_func_code' AS column_name, CASE
  WHEN count(modbus_func_code) = 0 THEN 'string'
  WHEN count_if(regexp_full_match(modbus_func_code, '-?[0-9]+') AND TRY_CAST(modbus_func_code AS INTEGER) IS NOT NULL) = count(modbus_func_code) THEN 'int'
  WHEN count_if(regexp_full_match(modbus_func_code, '-?[0-9]+') AND TRY_CAST(modbus_func_code AS BIGINT) IS NOT NULL) = count(modbus_func_code) THEN 'bigint'
  WHEN count_if(regexp_full_match(modbus_func_code, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) = count(modbus_func_code) THEN 'double'
  WHEN count_if(regexp_full_match(modbus_func_code, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?')) = count(modbus_func_code) THEN 'timestamp'
  ELSE 'string' END AS inferred_type FROM iiot_records
UNION ALL
SELECT CAST(21 AS INTEGER) AS position, 'modbus_reg_value' AS column_name, CASE
  WHEN count(modbus_reg_value) = 0 THEN 'string'
  WHEN count_if(regexp_full_match(modbus_reg_value, '-?[0-9]+') AND TRY_CAST(modbus_reg_value AS INTEGER) IS NOT NULL) = count(modbus_reg_value) THEN 'int'
  WHEN count_if(regexp_full_match(modbus_reg_value, '-?[0-9]+') AND TRY_CAST(modbus_reg_value AS BIGINT) IS NOT NULL) = count(modbus_reg_value) THEN 'bigint'
  WHEN count_if(regexp_full_match(modbus_reg_value, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) = count(modbus_reg_value) THEN 'double'
  WHEN count_if(regexp_full_match(modbus_reg_value, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?')) = count(modbus_reg_value) THEN 'timestamp'
  ELSE 'string' END AS inferred_type FROM iiot_records
UNION ALL
SELECT CAST(22 AS INTEGER) AS position, 'Attack_label' AS column_name, CASE
  WHEN count(Attack_label) = 0 THEN 'string'
  WHEN count_if(regexp_full_match(Attack_label, '-?[0-9]+') AND TRY_CAST(Attack_label AS INTEGER) IS NOT NULL) = count(Attack_label) THEN 'int'
  WHEN count_if(regexp_full_match(Attack_label, '-?[0-9]+') AND TRY_CAST(Attack_label AS BIGINT) IS NOT NULL) = count(Attack_label) THEN 'bigint'
  WHEN count_if(regexp_full_match(Attack_label, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) = count(Attack_label) THEN 'double'
  WHEN count_if(regexp_full_match(Attack_label, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?')) = count(Attack_label) THEN 'timestamp'
  ELSE 'string' END AS inferred_type FROM iiot_records
UNION ALL
SELECT CAST(23 AS INTEGER) AS position, 'Attack_Type' AS column_name, CASE
  WHEN count(Attack_Type) = 0 THEN 'string'
  WHEN count_if(regexp_full_match(Attack_Type, '-?[0-9]+') AND TRY_CAST(Attack_Type AS INTEGER) IS NOT NULL) = count(Attack_Type) THEN 'int'
  WHEN count_if(regexp_full_match(Attack_Type, '-?[0-9]+') AND TRY_CAST(Attack_Type AS BIGINT) IS NOT NULL) = count(Attack_Type) THEN 'bigint'
  WHEN count_if(regexp_full_match(Attack_Type, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) = count(Attack_Type) THEN 'double'
  WHEN count_if(regexp_full_match(Attack_Type, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?')) = count(Attack_Type) THEN 'timestamp'
  ELSE 'string' END AS inferred_type FROM iiot_records

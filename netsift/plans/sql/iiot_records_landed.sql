SELECT * FROM iiot_records

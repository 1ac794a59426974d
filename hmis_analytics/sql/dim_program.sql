SELECT id AS program_uid, healthArea AS health_area, country, dataElements AS expected_dataElements FROM programs

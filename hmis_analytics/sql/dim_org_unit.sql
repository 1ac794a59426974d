SELECT DISTINCT orgUnit_uid, facility_name, district_name, region_name, country_name, facility_level FROM hier

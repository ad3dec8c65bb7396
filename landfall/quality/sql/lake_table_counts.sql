-- The rows and the stored columns of each of the lake's ten tables.
-- needs: fact_immigration, dim_immigrants, dim_flight_details, dim_countries, dim_cities
-- needs: city_demography, city_stats, airports_dim, airports_stats, distinct_temperatures
SELECT 'fact_immigration' AS table_name, count(*) AS row_count,
    'cic_id:double,year:double,month:double,arrival_date:date,departure_date:date,mode:double,'
    || 'visatype:string' AS found_schema
FROM fact_immigration
UNION ALL
SELECT 'dim_immigrants', count(*),
    'id:bigint,cic_id:double,cit:double,res:double,visa:double,age:double,occupation:string,'
    || 'gender:string,address:string,INS_number:string'
FROM dim_immigrants
UNION ALL
SELECT 'dim_flight_details', count(*), 'id:bigint,cic_id:double,flight_number:string,airline:string'
FROM dim_flight_details
UNION ALL
SELECT 'dim_countries', count(*), 'id:bigint,code:string,country:string' FROM dim_countries
UNION ALL
SELECT 'dim_cities', count(*), 'id:bigint,code:string,city:string,state:string' FROM dim_cities
UNION ALL
SELECT 'city_demography', count(*),
    'City:string,State:string,State Code:string,Male Population:string,Female Population:string,'
    || 'Foreign-born:string,Number of Veterans:string,Race:string'
FROM city_demography
UNION ALL
SELECT 'city_stats', count(*),
    'City:string,State Code:string,Median Age:string,Average Household Size:string,Count:string'
FROM city_stats
UNION ALL
SELECT 'airports_dim', count(*),
    'ident:string,type:string,name:string,continent:string,gps_code:string,iata_code:string,'
    || 'local_code:string,iso_country:string'
FROM airports_dim
UNION ALL
SELECT 'airports_stats', count(*), 'ident:string,elevation_ft:string,coordinates:string'
FROM airports_stats
UNION ALL
SELECT 'dim_temperature', count(*),
    'obs_date:string,avg_temp:string,avg_temp_uncertainty:string,City:string,Country:string,'
    || 'latitude:string,longitude:string'
FROM distinct_temperatures

-- The names of the standard header in lower case, as one list.
SELECT string_split(
    'id,severity,start_time,end_time,start_lat,start_lng,end_lat,end_lng,distance(mi),description,street,city,'
    || 'county,state,zipcode,country,timezone,airport_code,weather_timestamp,temperature(f),wind_chill(f),'
    || 'humidity(%),pressure(in),visibility(mi),wind_direction,wind_speed(mph),precipitation(in),weather_condition,'
    || 'amenity,bump,crossing,give_way,junction,no_exit,railway,roundabout,station,stop,traffic_calming,'
    || 'traffic_signal,turning_loop,sunrise_sunset,civil_twilight,nautical_twilight,astronomical_twilight',
    ','
) AS standard

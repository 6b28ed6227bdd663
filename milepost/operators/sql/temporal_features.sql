SELECT id, start_time, hour_of_day, day_of_week, is_weekend, is_rush_hour FROM ${plans/uncleaned_features}

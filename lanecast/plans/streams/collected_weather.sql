SELECT * FROM collect_weather_events

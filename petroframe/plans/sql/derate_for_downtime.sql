SELECT date, field, potential_gross_bopd, downtime_hours,
  potential_gross_bopd * greatest(0.0::DOUBLE, (24.0::DOUBLE - downtime_hours::DOUBLE) / 24.0::DOUBLE) + 0.0::DOUBLE
    AS gross_production_bopd FROM field_readings

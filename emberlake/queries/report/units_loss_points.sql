SELECT number_units_responding, property_loss FROM staged_incidents

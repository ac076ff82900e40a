SELECT X, Y, DATE, TIME, Name, STREET, OFFENSE_DESCRIPTION FROM offense_view

"""Travel advice: airport, departure time and airline recommendations, and expected delays."""

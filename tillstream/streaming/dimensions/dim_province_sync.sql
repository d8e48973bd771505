SELECT id, name, area_code, iso_code, iso_3166_2 FROM provinces

SELECT id, spu_name FROM spus

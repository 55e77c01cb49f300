"""Default catalog seed rows of the ticket service.

These are the rows a fresh store starts with; the values are result data
(codes and display names appear in listings and audit text) and are kept
exactly as the service defines them.
"""

from __future__ import annotations

# Statuses: (code, name, description, sort_order), in workflow order.
STATUSES = [
    ("pendiente", "Pendiente", "Estado inicial, incidencia creada pero no asignada", 1),
    ("asignada", "Asignada", "Incidencia asignada a un responsable", 2),
    ("en_proceso", "En Proceso", "Responsable está trabajando en la incidencia", 3),
    ("resuelta", "Resuelta", "Incidencia resuelta, pendiente de cierre", 4),
    ("cerrada", "Cerrada", "Incidencia cerrada definitivamente", 5),
    ("cancelada", "Cancelada", "Incidencia cancelada", 6),
]

# Priorities: (code, name, description, level, color).
PRIORITIES = [
    ("baja", "Baja", "No urgente, puede esperar", 1, "#28A745"),
    ("media", "Media", "Prioridad normal", 2, "#FFC107"),
    ("alta", "Alta", "Requiere atención pronta", 3, "#FD7E14"),
    ("urgente", "Urgente", "Requiere atención inmediata", 4, "#DC3545"),
]

# Categories: (code, name, description).
CATEGORIES = [
    ("infraestructura", "Infraestructura", "Problemas de edificios, aulas, mobiliario"),
    ("tecnologia", "Tecnología", "Problemas de equipos, redes, software"),
    ("servicios", "Servicios", "Problemas con servicios generales"),
    ("seguridad", "Seguridad", "Incidencias de seguridad"),
    ("limpieza", "Limpieza", "Problemas de limpieza y mantenimiento"),
    ("otros", "Otros", "Otras incidencias no categorizadas"),
]

# Locations: (code, name, building, floor).
LOCATIONS = [
    ("edificio_a_p1", "Edificio A - Piso 1", "Edificio A", "1"),
    ("edificio_a_p2", "Edificio A - Piso 2", "Edificio A", "2"),
    ("edificio_b_p1", "Edificio B - Piso 1", "Edificio B", "1"),
    ("biblioteca", "Biblioteca Central", "Biblioteca", "PB"),
    ("cafeteria", "Cafetería", "Servicios", "PB"),
    ("laboratorio_1", "Laboratorio de Cómputo 1", "Edificio C", "1"),
    ("laboratorio_2", "Laboratorio de Cómputo 2", "Edificio C", "2"),
    ("auditorio", "Auditorio Principal", "Edificio Central", "PB"),
]

# Column layout of each seed list above.
SEED_COLUMNS = {
    "statuses": ("code", "name", "description", "sort_order"),
    "priorities": ("code", "name", "description", "level", "color"),
    "categories": ("code", "name", "description"),
    "locations": ("code", "name", "building", "floor"),
}

DEFAULT_SEEDS = {
    "statuses": STATUSES,
    "priorities": PRIORITIES,
    "categories": CATEGORIES,
    "locations": LOCATIONS,
}

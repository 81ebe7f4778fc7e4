"""Hand-written rules that detect licenses by name, identifier, URL and wording.

Patterns are regular expressions over the text's lowercased words joined by single spaces, so
"CC BY-NC 4.0" is normalized to `cc by nc 4 0`. They match whole words only. A rule's keyword is a
word that every match contains and acts as a prefilter: the rule is skipped for texts without it.
"""

from __future__ import annotations

from dataclasses import dataclass
from enum import IntEnum


class Priority(IntEnum):
    """Specificity of a match. When matches overlap, the higher priority takes precedence."""

    HINT = 1
    FAMILY = 2
    VARIANT = 3
    WORDING = 4


@dataclass(frozen=True)
class Rule:
    """A detection rule for the license identified by `label`."""

    label: str
    priority: Priority
    keyword: str
    pattern: str


def _parse_rules(priority: Priority, table: str) -> list[Rule]:
    rows = (line.split(maxsplit=2) for line in table.strip().splitlines())
    return [Rule(label, priority, keyword, pattern) for label, keyword, pattern in rows]


# Each line contains a label, a keyword and a pattern.

# Excerpts from license texts and their standard notices.
_WORDING_TABLE = r"""
mit           hereby          permission is hereby granted free of charge to any person obtaining
mit           substantial     included in all copies or substantial portions of the software
boost         organization    granted free of charge to any person or organization obtaining a copy
boost         executable      solely in the form of machine executable object code generated by
ncsa          deal            to deal with the software without restriction
x11           consortium      the name of the x consortium shall not be used in advertising
apache        compliance      you may not use this file except in compliance with the licen[cs]e
apache        asf             licensed to the apache software foundation asf under one or more
apache        reproduction    terms and conditions for use reproduction and distribution
bsd           binary          redistribution and use in source and binary forms with or without
bsd           redistributions redistributions of source code must retain the above copyright notice
bsd           redistributions redistributions in binary form must reproduce the above copyright
bsd-3-clause  endorse         may (not )?be used to endorse or promote products derived from this
bsd-4-clause  advertising     all advertising materials mentioning features or use of this software
isc           fee             distribute this software for any purpose with or without fee is hereby
hpnd          fee             and its documentation for any purpose and without fee is hereby
postgresql    fee             without fee and without a written agreement is hereby granted
zlib          misrepresented  the origin of this software must not be misrepresented
zlib          plainly         altered source versions must be plainly marked as such
gpl           redistribute    redistribute it and or modify it under the terms of the gnu general
gpl           received        should have received a copy of the gnu general public licen[cs]e
gpl           copyleft        gnu general public license is a free copyleft license for software
lgpl          redistribute    redistribute it and or modify it under the terms of the gnu lesser
lgpl          received        should have received a copy of the gnu (lesser|library) general public
agpl          affero          redistribute it and or modify it under the terms of the gnu affero
agpl          affero          should have received a copy of the gnu affero general public
agpl          cooperation     cooperation with the community in the case of network server software
gfdl          invariant       with (no|the) invariant sections
fsfap         royalty         are permitted in any medium without royalty provided the copyright
mpl           mozilla         this source code form is subject to the terms of the mozilla public
mpl           mpl             if a copy of the mpl was not distributed with this file
epl           eclipse         materials are made available under the terms of the eclipse
cddl          cddl            include this cddl header in each file
eupl          eupl            approved by the european commission subsequent versions of the eupl
artistic      perl            under the same terms as perl itself
openssl       openssl         software developed by the openssl project for use in the openssl
php           php             this product includes php software freely available
ofl           font            this font software is licensed under the sil open font licen[cs]e
unlicense     unencumbered    this is free and unencumbered software released into the public domain
cc0           waived          has waived all copyright and related or neighbou?ring rights
cc0           dedicated       dedicated all copyright and related and neighbou?ring rights
wtfpl         wtfpl           under the terms of the wtfpl
beerware      beer            this stuff is worth it you can buy (me|us) a beer in return
json          evil            the software shall be used for good not evil
blessing      blessing        in place of a legal notice here is a blessing
commons-clause sell           does not grant to you the right to sell the software
elastic       hosted          may not provide the software to third parties as a hosted or managed
busl          anniversary     the fourth anniversary of the first publicly available distribution
ogl           sector          contains public sector information licensed under the open government
gutenberg     ebook           this ebook is for the use of anyone anywhere
proprietary   reproduced      no part of this (publication|book|work|document) may be reproduced
proprietary   copying         unauthori[sz]ed copying of this file via any medium is strictly
proprietary   rewritten       may not be published broadcast rewritten or redistributed
"""

# Variants of a license family whose specific terms affect reuse.
_VARIANT_TABLE = r"""
cc-by-nc-nd   cc              cc by nc nd
cc-by-nc-sa   cc              cc by nc sa
cc-by-nc      cc              cc by nc
cc-by-nd      cc              cc by nd
cc-by-sa      cc              cc by sa
cc-by-nc-nd   attribution     attribution non ?commercial no ?deriv(s|atives?)
cc-by-nc-sa   attribution     attribution non ?commercial share ?alike
cc-by-nc      attribution     attribution non ?commercial
cc-by-nd      attribution     attribution no ?deriv(s|atives?)
cc-by-sa      attribution     attribution share ?alike
cc-by-nc-nd   creativecommons creativecommons org licenses by (nc nd|nd nc)
cc-by-nc-sa   creativecommons creativecommons org licenses by nc sa
cc-by-nc      creativecommons creativecommons org licenses by nc
cc-by-nd      creativecommons creativecommons org licenses by nd
cc-by-sa      creativecommons creativecommons org licenses by sa
cc-by-nc-nd   namensnennung   namensnennung nicht ?kommerziell keine ?bearbeitung(en)?
cc-by-nc-sa   namensnennung   namensnennung nicht ?kommerziell weitergabe unter gleichen bedingungen
cc-by-nc      namensnennung   namensnennung nicht ?kommerziell
cc-by-nd      namensnennung   namensnennung keine ?bearbeitung(en)?
cc-by-sa      namensnennung   namensnennung weitergabe unter gleichen bedingungen
cc-by-nc-nd   commerciale     attribution pas d[ ’]utilisation commerciale pas de modification
cc-by-nc-sa   commerciale     attribution pas d[ ’]utilisation commerciale partage dans les mêmes
cc-by-nc      commerciale     attribution pas d[ ’]utilisation commerciale
cc-by-nd      attribution     attribution pas de modification
cc-by-sa      partage         attribution partage dans les mêmes conditions
cc-by-nc-nd   atribución      atribución no ?comercial sin ?derivadas
cc-by-nc-sa   atribución      atribución no ?comercial compartir ?igual
cc-by-nc      atribución      atribución no ?comercial
cc-by-nd      atribución      atribución sin ?derivadas
cc-by-sa      atribución      atribución compartir ?igual
cc0           creativecommons creativecommons org publicdomain zero
cc0           zero            (cc|creative commons) zero
cc0           cc0             cc0( 1 0)?( universal)?( public domain dedication)?
public-domain creativecommons creativecommons org publicdomain mark
agpl          affero          (gnu )?affero (general public licen[cs]e|gpl)
agpl          agpl            gnu org licenses agpl
lgpl          lesser          (gnu )?lesser (gnu )?(general public licen[cs]e|gpl)
lgpl          library         (gnu )?library general public licen[cs]e
lgpl          lgpl            gnu org licenses (old licenses )?lgpl
gpl-classpath classpath       (gpl(v2| 2( 0)?)? with (the )?)classpath exception
gpl-gcc       gcc             gcc runtime library exception
apache-llvm   llvm            apache (licen[cs]e )?v?2 0 with llvm exceptions?
mit-0         mit             mit (0|no attribution)( licen[cs]e)?
0bsd          0bsd            0bsd
0bsd          bsd             (bsd zero clause|zero clause bsd)( licen[cs]e)?
bsd-2-clause  bsd             (bsd (2|two) clause|(2|two) clause bsd|simplified bsd)( licen[cs]e)?
bsd-2-clause  freebsd         freebsd licen[cs]e
bsd-3-clause  bsd             (bsd (3|three) clause|(3|three) clause bsd)( licen[cs]e)?
bsd-3-clause  bsd             (new|modified|revised) bsd licen[cs]e
bsd-4-clause  bsd             (bsd (4|four) clause|(4|four) clause bsd|original bsd licen[cs]e)
cecill-b      cecill          cecill b
cecill-c      cecill          cecill c
cdla-permissive permissive    (cdla|community data license agreement) permissive
cdla-sharing  sharing         (cdla|community data license agreement) sharing
polyform-nc   polyform        polyform non ?commercial
pddl          dedication      public domain dedication and licen[cs]e
odc-by        commons         open data commons attribution licen[cs]e
"""

# License names, abbreviations, identifiers and URLs.
_FAMILY_TABLE = r"""
gpl           gnu             gnu (general )?public licen[cs]e
gpl           gpl             (gnu gpl|gpl (v|version )?[123]|gpl licen[cs]ed?|under (the )?gpl)
gpl           gplv2           gplv2
gpl           gplv3           gplv3
gpl           gpl             gnu org (licenses (old licenses )?|copyleft )gpl
gpl           gnu             (licence publique générale|licencia pública general( de)?) gnu
lgpl          lgpl            lgpl
lgpl          lgplv2          lgplv2
lgpl          lgplv3          lgplv3
agpl          agpl            agpl
agpl          agplv3          agplv3
gfdl          gnu             gnu (free documentation licen[cs]e|fdl|org licenses fdl)
gfdl          gfdl            gfdl
apache        apache          apache (software )?(licen[cs]ed?|lizenz)
apache        apache          (identifier|licen[cs]e|under( the)?) apache (v?2 0|1 1)
apache        apache          apache org licenses
apache        apache          (licence|licencia) apache
mit           mit             mit (style )?licen[cs]ed?
mit           mit             ((identifier|licen[cs]e|licencia) mit|der mit lizenz)
mit           opensource      opensource org licenses? mit
mit           expat           expat licen[cs]e
x11           x11             x11 licen[cs]e
bsd           bsd             bsd (style )?(licen[cs]ed?|lizenz)
bsd           bsd             (licence|licencia) bsd
isc           isc             (isc licen[cs]ed?|(identifier|licenses?) isc)
mpl           mozilla         mozilla public licen[cs]e
mpl           mpl             (mpl v?[12]|mozilla org mpl)
npl           netscape        netscape public licen[cs]e
epl           eclipse         eclipse public licen[cs]e
epl           epl             (epl v?[12] 0|eclipse org legal epl)
edl           eclipse         eclipse distribution licen[cs]e
cpl           common          common public licen[cs]e
cpal          attribution     common public attribution licen[cs]e
ipl           ibm             ibm public licen[cs]e
cddl          distribution    common development and distribution licen[cs]e
cddl          cddl            cddl( 1 [01]| licen[cs]e)
eupl          european        european union public licen[cs]e
eupl          eupl            eupl
cecill        cecill          cecill
osl           software        open software licen[cs]e
afl           academic        academic free licen[cs]e
ecl           educational     educational community licen[cs]e
artistic      artistic        (perl artistic licen[cs]e|artistic (licen[cs]e )?[12] 0)
boost         boost           boost software licen[cs]e
boost         bsl             bsl 1 0
zlib          zlib            (zlib (libpng )?licen[cs]e|identifier zlib)
libpng        libpng          libpng licen[cs]e
openssl       openssl         openssl licen[cs]e
openldap      openldap        openldap public licen[cs]e
python        python          python software foundation licen[cs]e
python        psf             psf (2 0|licen[cs]e)
php           php             php licen[cs]e
ruby          ruby            ruby licen[cs]e
postgresql    postgresql      postgresql licen[cs]e
vim           vim             vim licen[cs]e
zpl           zope            zope public licen[cs]e
ncsa          ncsa            ncsa open source licen[cs]e
upl           permissive      universal permissive licen[cs]e
ms-pl         microsoft       microsoft public licen[cs]e
ms-rl         reciprocal      microsoft reciprocal licen[cs]e
rpl           reciprocal      reciprocal public licen[cs]e
apsl          apple           apple public source licen[cs]e
sleepycat     sleepycat       sleepycat licen[cs]e
nasa          nasa            nasa open source agreement
lppl          latex           latex project public licen[cs]e
lppl          lppl            lppl
w3c           w3c             w3c (software|document)( and document| notice and)? licen[cs]e
unicode       unicode         unicode (inc )?licen[cs]e
mulan         mulan           mulan (psl|permissive software licen[cs]e)
blue-oak      oak             blue oak model licen[cs]e
hpnd          historical      historical permission notice and disclaimer
unlicense     unlicense       (the unlicense|unlicense org|identifier unlicense)
wtfpl         wtfpl           wtfpl
beerware      beerware        beerware
beerware      ware            beer ware licen[cs]e
ofl           font            (sil )?open font licen[cs]e
ofl           ofl             (ofl 1 [01]|sil ofl)
cern-ohl      cern            cern (ohl|open hardware licen[cs]e)
sspl          server          server side public licen[cs]e
sspl          sspl            sspl
busl          business        business source licen[cs]e
busl          busl            busl 1 1
elastic       elastic         elastic licen[cs]e
fsl           functional      functional source licen[cs]e
polyform      polyform        polyform (\S+ ){0,2}licen[cs]e
commons-clause clause         commons clause
hippocratic   hippocratic     hippocratic licen[cs]e
openrail      openrail        openrail
openrail      responsible     responsible ai licen[cs]e
cc-by         cc              cc by
cc-by         commons         creative commons (attribution|namensnennung|atribución|reconocimiento)
cc-by         creativecommons creativecommons org licenses by
cc-by         attribution     attribution [1-4] [05] (international|unported|generic)
odbl          database        open database licen[cs]e
odbl          odbl            odbl
odc-by        odc             odc by
pddl          pddl            (odc pddl|pddl 1 0)
cdla          agreement       community data licen[cs]e agreement
ogl           government      open government licen[cs]e
dl-de         datenlizenz     datenlizenz deutschland
etalab        ouverte         licence ouverte
free-art      art             (free art licen[cs]e|licence art libre)
opl           publication     open publication licen[cs]e
open-game     game            open game licen[cs]e
gutenberg     gutenberg       project gutenberg (tm )?licen[cs]e
"""

# Rights statements that do not name a specific license.
_HINT_TABLE = r"""
proprietary   reserved        all rights reserved
proprietary   vorbehalten     alle rechte vorbehalten
proprietary   droits          tous droits r[ée]serv[ée]s
proprietary   reservados      todos (los derechos|os direitos) reservados
proprietary   riservati       tutti i diritti (sono )?riservati
proprietary   voorbehouden    alle rechten voorbehouden
proprietary   confidential    (proprietary and confidential|confidential and proprietary)
non-commercial only           for (personal (and )?)?non ?commercial (use|purposes) only
non-commercial commercial     not for commercial use
no-ai-training mining         text and data mining (is )?(not permitted|prohibited|reserved)
no-ai-training train          may not be used to train (ai|artificial intelligence|machine learning)
public-domain domain          (in|into|to) the public domain
public-domain gemeinfrei      gemeinfrei
public-domain domaine         dans le domaine public
public-domain dominio         (de|en el) dominio p[úu]blico
creative-commons commons      creative commons
creative-commons reserved     some rights reserved
"""

# Order matters: for matches with the same span and priority, the earlier rule takes precedence.
RULES = (
    *_parse_rules(Priority.WORDING, _WORDING_TABLE),
    *_parse_rules(Priority.VARIANT, _VARIANT_TABLE),
    *_parse_rules(Priority.FAMILY, _FAMILY_TABLE),
    *_parse_rules(Priority.HINT, _HINT_TABLE),
)
